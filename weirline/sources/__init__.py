"""Data sources: stored tables, replays, text files, polled endpoints and relational catalogs."""
