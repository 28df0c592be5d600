-- Rows per tier and source month once the pulled months have replaced the stored ones.
SELECT source_month, origin = 'sold_pulls' AS refreshed, count(*) AS flagged_rows,
       count(*) FILTER (ready) AS ready_rows, count(*) FILTER (ready AND located) AS geo_valid_rows,
       count(*) - count(rate_30yr_fixed) AS rows_without_rate
FROM read_rows LEFT JOIN month_rates USING (year_month)
WHERE origin = 'sold_pulls' OR origin = 'sold_history' AND source_month NOT IN (SELECT source_month FROM sold_pulls)
GROUP BY 1, 2
