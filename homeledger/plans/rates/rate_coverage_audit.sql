-- Why stored and pulled sales do or do not get a rate.
SELECT source_month, count(*) AS sale_rows, count(*) - count(closed) AS no_close_date_rows,
       count(closed) - count(m.year_month) AS uncovered_rows,
       count(m.year_month) - count(rate_30yr_fixed) AS valueless_rows,
       count(rate_30yr_fixed) AS matched_rows, avg(rate_30yr_fixed) AS mean_rate
FROM read_rows r LEFT JOIN month_rates m ON r.year_month = m.year_month WHERE origin LIKE 'sold%' GROUP BY 1
