-- Home sales for every subset of county, subtype and month.
SELECT grouping(s.county, s.subtype, s.year_month)::INT AS rollup_level, coalesce(s.county, 'All') AS county,
       coalesce(s.subtype, 'All') AS subtype, coalesce(s.year_month, 'All') AS year_month,
       count(*) AS sale_count, sum(price) AS volume, avg(days) AS mean_days_on_market,
       median(price) AS median_price, median(price_per_sqft) AS median_price_per_sqft
FROM home_sales s GROUP BY CUBE (s.county, s.subtype, s.year_month) HAVING count(*) > 0
