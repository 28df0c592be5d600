-- Home sales per month.
SELECT year_month, count(*) AS sale_count, sum(price) AS volume, median(price) AS median_price,
       median(price_per_sqft) AS median_price_per_sqft, median(days) AS median_days_on_market,
       avg((price > asking)::INT) FILTER (asking > 0) AS above_list_share, rate_30yr_fixed
FROM home_sales LEFT JOIN month_rates USING (year_month) GROUP BY ALL
