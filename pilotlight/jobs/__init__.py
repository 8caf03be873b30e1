"""Batch jobs that read a source and write tables or topics. A failed write fails the job."""
