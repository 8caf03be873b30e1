"""Reusable ``DataFrame -> DataFrame`` transformations to chain with ``DataFrame.transform``."""
