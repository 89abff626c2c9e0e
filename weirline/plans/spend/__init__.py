"""Hourly spend per account: the streaming report, its backfills and corrections, and finance dashboards."""
