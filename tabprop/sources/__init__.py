"""Readers with declared schemas and exactly-once writers."""
