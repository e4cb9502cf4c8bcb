"""Generic table operators with no vehicle-specific logic: take DataFrames and column names, return DataFrames."""
