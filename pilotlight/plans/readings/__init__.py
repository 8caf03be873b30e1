"""Queries over the reading topic."""
