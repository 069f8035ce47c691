"""Access-log analytics on Spark.

``plans`` contains the batch jobs that write and maintain tables, ``streaming`` their streaming
counterparts, and ``reports`` and ``models`` the analytical queries over the logs. They build on
the readers and tables in ``sources``, the DataFrame transformations in ``operators`` and the
column expressions in ``functions``.
"""

__version__ = "0.2.0"
