"""Models trained on Silver data.

Every model is a table of exact counts or is derived from one. Training is a single aggregation, scoring is a join,
and results are deterministic regardless of partitioning.
"""
