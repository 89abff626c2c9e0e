"""Response validation, change detection and health monitoring for polled endpoints."""
