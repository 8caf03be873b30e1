"""Queries over the document archive and the stored volume report."""
