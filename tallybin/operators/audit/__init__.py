"""Detect data quality errors, propose fixes and score the results."""
