"""Predefined queries over a directory of recorded tables, each taking ``(spark, data_dir)``.

Reports are computed directly from the tables. Job queries replay the recorded rows, unchanged,
through the CSV files or topic that the job reads in production, and return the job's output.
A ``.sql`` file next to a query is an independent DuckDB reference implementation of it.
"""
