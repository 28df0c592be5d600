"""Exact and sketch-based profiles of the raw history tables."""
