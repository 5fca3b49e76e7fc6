"""Operators that turn a raw corpus into training data for language models.

Each module contains one DataFrame operator, or a model fitted by an operator. ``queries`` applies the operators to
the tables in a corpus directory. Nothing outside this package depends on it.

Operators read only the columns listed in their docstrings and ignore all others, regardless of name. Operators
that filter or rewrite documents pass all columns through.
"""
