"""Price indexes and models fitted to the history tables."""
