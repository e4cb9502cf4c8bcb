"""Column expressions for parsing raw text: missing-value markers, trimming, numbers, dates, times and CSV fields.

Every function takes a column name and returns a native Spark expression, so no data is serialized to Python.
The expressions are written as SQL strings because that takes one JVM call, whereas building the same
tree from ``Column`` objects takes several hundred.
"""
