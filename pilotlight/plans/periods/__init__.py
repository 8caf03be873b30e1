"""Queries over the wide meter export."""
