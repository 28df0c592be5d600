-- Missing cells per field among Residential listing rows.
WITH cells AS (
    SELECT column_name, true AS counted, as_cell(raw) AS cell
    FROM (
        SELECT COLUMNS(* EXCLUDE (source_month, pulled_at))::VARCHAR
        FROM listing_history WHERE propertytype = 'Residential'
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(counted) - count(cell) AS missing_count,
       missing_count / nullif(count(counted), 0) AS missing_pct,
       10 * missing_count > 9 * count(counted) AS flag_gt_90pct_missing
FROM (SELECT unnest(listing_fields()) AS column_name) LEFT JOIN cells USING (column_name) GROUP BY 1
