"""Sinks for warehouse tables, delimited exports and relational databases."""
