"""Structured Streaming jobs that keep the current tables and marts up to date."""
