"""Loaders that transform raw inputs into inventory tables.

Each module has functions that compute a report from DataFrames, and a job that reads the landing zone,
reports data quality issues, overwrites the target table and returns the report's rows.
"""
