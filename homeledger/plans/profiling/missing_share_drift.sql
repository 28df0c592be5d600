-- Each text field's missing share per source month, against the month before.
WITH shares AS (
    SELECT source_month, column_name, count(*) - count(cell) AS missing_count, missing_count / count(*) AS missing_pct
    FROM sold_cells WHERE column_name <> 'listingkey' GROUP BY 1, 2
)
SELECT *, lag(missing_pct) OVER (PARTITION BY column_name ORDER BY source_month) AS previous_pct,
       CASE WHEN missing_pct = 1 AND previous_pct < 1 THEN 'vanished'
            WHEN missing_pct < 1 AND previous_pct = 1 THEN 'appeared' END AS drift
FROM shares
