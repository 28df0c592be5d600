-- The sparse and the private columns.
SELECT column_name, reason, missing_pct FROM dropped_columns
