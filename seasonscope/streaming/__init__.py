"""Structured Streaming jobs over weekly sales files as they arrive."""
