"""Queries over the alert topic."""
