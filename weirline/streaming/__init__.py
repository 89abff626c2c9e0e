"""Streaming job lifecycle (run, resume, finish) and state management."""
