"""Structured Streaming jobs over the message topic and the daily feeds."""
