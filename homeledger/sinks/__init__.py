"""Writers for Parquet tables, CSV files and reports. Each is safe to rerun after an interruption."""
