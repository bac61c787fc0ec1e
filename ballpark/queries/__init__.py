"""Predefined queries. Each takes a SparkSession and the source data directory, and returns a DataFrame.

Queries set the dates and options for a run and delegate to the rest of the library. Those that
persist data write to a new directory under ``spark.checkpoint.dir`` and read their result back from it.
"""
