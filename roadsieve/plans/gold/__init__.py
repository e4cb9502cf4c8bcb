"""Gold layer: analysis-ready tables and aggregates built from Silver."""
