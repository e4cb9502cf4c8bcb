"""Spark jobs that turn raw road-collision exports into typed, quality-checked tables."""

__version__ = "0.1.0"
