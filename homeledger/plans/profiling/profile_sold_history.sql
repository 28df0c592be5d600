-- Missing cells per field among Residential sold rows.
SELECT column_name, count(residential) - count(cell) AS missing_count,
       missing_count / nullif(count(residential), 0) AS missing_pct,
       10 * missing_count > 9 * count(residential) AS flag_gt_90pct_missing
FROM history_columns LEFT JOIN (FROM sold_cells WHERE residential) USING (column_name) GROUP BY 1
