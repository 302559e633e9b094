"""Structured Streaming jobs over the send history."""
