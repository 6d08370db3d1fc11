"""Whole jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet dataset
per table (``<root>/<table>.parquet``), pins the session to UTC, and leaves
the physical plan to Catalyst and adaptive execution.
"""
