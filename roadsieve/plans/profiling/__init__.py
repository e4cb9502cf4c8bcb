"""Exact and approximate profiles of the raw columns."""
