"""Cleaning jobs: quality tiers, quality reports, and repairs for data that cleaning would discard."""
