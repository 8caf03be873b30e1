"""Structured Streaming jobs. Each job starts its queries and returns them without blocking."""
