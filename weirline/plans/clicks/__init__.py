"""Clickstream analytics: counts, sessions, article transitions, forecasts and recommendations."""
