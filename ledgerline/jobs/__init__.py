"""Runnable jobs: each takes a SparkSession and the folder holding the shop's tables.

A job reads the Parquet tables it needs from the folder (``<name>.parquet``),
runs one of the library's plans with its default parameters and returns the
result as a DataFrame.  Jobs that write tables or state put them in a fresh
folder under the session's shared checkpoint folder.
"""
