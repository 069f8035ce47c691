"""Batch jobs that build and maintain stored tables.

Each job takes its paths or tables as arguments. A companion ``(spark, data_dir)`` query runs the
job on a data directory, with the tables in scratch storage, and returns the written output.
"""
