-- The fields whose meaning differs between the stored row and a later pulled one.
WITH cells AS (
    FROM (
        SELECT origin, pulled_at, COLUMNS(lambda name: list_contains(sold_fields(), name))
        FROM read_rows WHERE origin LIKE 'sold%' AND is_latest
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (origin, pulled_at, listingkey))))
)
SELECT listingkey, column_name, as_cell(a.cell) AS old_value, as_cell(b.cell) AS new_value
FROM cells a JOIN cells b USING (listingkey, column_name)
WHERE a.origin = 'sold_history' AND b.origin = 'sold_pulls' AND b.pulled_at > a.pulled_at AND CASE
    WHEN list_contains(numeric_fields(), column_name) THEN as_amount(a.cell) IS DISTINCT FROM as_amount(b.cell)
    WHEN list_contains(date_fields(), column_name) THEN as_date(a.cell) IS DISTINCT FROM as_date(b.cell)
    WHEN column_name LIKE '%yn' THEN as_boolean(a.cell) IS DISTINCT FROM as_boolean(b.cell)
    ELSE as_trimmed(a.cell) IS DISTINCT FROM as_trimmed(b.cell)
END
