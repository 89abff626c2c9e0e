"""Export of the accounts table to external systems."""
