"""Readers of the raw tables, their validation, and the sinks."""
