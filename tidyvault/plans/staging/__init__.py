"""Standardize customer records and validate them against the ordered rules."""
