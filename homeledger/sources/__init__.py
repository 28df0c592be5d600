"""Readers for stored tables, saved feed pages, delivered CSV extracts and the rate series."""
