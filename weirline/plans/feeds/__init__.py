"""Generic feed-level processing: running totals and gap detection."""
