"""Spark jobs that turn raw real-estate listing feeds into clean tables and market metrics."""

__version__ = "0.1.0"
