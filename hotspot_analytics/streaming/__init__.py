"""Structured Streaming jobs over log lines and connection facts."""
