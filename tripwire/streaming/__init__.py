"""Structured Streaming forms of the alert job: live rules, alerts and queryable device state."""
