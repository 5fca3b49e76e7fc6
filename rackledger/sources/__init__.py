"""Readers for raw inputs: landed API responses, delimited exports, workbooks and live services."""
