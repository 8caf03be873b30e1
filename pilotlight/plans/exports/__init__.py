"""Queries over the CSV exports."""
