"""Ingestion and export jobs: extraction, consolidation, delivery audits and CSV export."""
