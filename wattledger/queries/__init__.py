"""Predefined queries. Each takes a SparkSession and a warehouse or table directory, and returns a DataFrame.

The input directory is never modified. A query that runs a job does so in a new warehouse under
``spark.checkpoint.dir`` that inherits the input tables, and returns what the job wrote there, so it doubles as
a dry run. Keyword arguments default to the dates of the sample dataset. To run a job against the real
warehouse, use :mod:`wattledger.plans` or the CLI.
"""
