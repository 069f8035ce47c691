"""Read-only analytical reports over the logs.

Each report is a function of DataFrames and parameters. A companion query that takes
``(spark, data_dir)`` runs it on a data directory with the site's default parameters. By convention,
``logs`` holds log table rows and ``lines`` holds raw lines as delivered.
"""
