"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

The input directory may also be a lake, and is never modified. A query that runs a job creates a working lake from the
input tables in the session's shared directory, runs the job there and returns the results read back from it.
"""
