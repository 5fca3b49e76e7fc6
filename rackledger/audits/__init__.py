"""Data quality jobs that check the completeness and validity of raw inputs, before or alongside loading."""
