"""Readers and writers for CSV snapshots, the ingestion archive, data lake layers and append-only tables."""
