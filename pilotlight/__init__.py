"""Spark jobs for gas-meter readings and operational alerts."""

__version__ = "0.1.0"
