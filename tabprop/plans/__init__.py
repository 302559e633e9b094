"""The three workloads as Spark jobs: click propensity, stroke risk, loan approval.

Each public query function takes ``(spark, data_dir)``, reads the input tables
from ``data_dir`` and returns a DataFrame. SQL constants beside them
state the same results for DuckDB over views named like the tables.
"""
