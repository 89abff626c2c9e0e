"""Keyword watch: match text lines against a keyword that is updated by a second stream."""
