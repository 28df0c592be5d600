-- Home sales per county and month.
SELECT county, year_month, count(*) AS sale_count, sum(price) AS volume, avg(price_per_sqft) AS mean_price_per_sqft
FROM home_sales GROUP BY ALL
