"""Bookkeeping, reports and audits for cattle and sheep sales, on Apache Spark.

Every entry point takes a SparkSession and a data directory, and returns a DataFrame.
Entry points are exported by ``jobs``, ``reports``, ``audits``, ``models`` and ``streaming``.
"""
