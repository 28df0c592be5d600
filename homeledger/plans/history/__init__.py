"""Incremental loads of monthly pulls into the history tables, and audits of those tables."""
