"""Geospatial analysis of sales."""
