"""Predefined jobs that run on a directory of the shop's Parquet tables.

Each job takes a SparkSession and the data directory and returns a DataFrame. Other arguments are optional: default
dates come from `calendar`, and jobs that write output default to a new directory on the shared file system.

Each job module has a companion `*_sql` module with DuckDB reference queries, written independently of the Spark
code. The tests validate job results against these queries.
"""
