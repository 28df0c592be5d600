-- Correlations of monthly sales and prices with earlier rates.
WITH monthly AS (
    SELECT county, date_trunc('month', closed) AS month, count(*) AS sales, median(price_per_sqft) AS level
    FROM home_sales GROUP BY ALL
), lagged AS (
    SELECT *, strftime(month - to_months(lag_months), '%Y-%m') AS year_month
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_months FROM monthly)
), paired AS (
    SELECT county, lag_months, round(rate_30yr_fixed, 12) AS rate, sales + 0 * rate AS sales, level + 0 * rate AS level
    FROM lagged LEFT JOIN month_rates USING (year_month)
)
SELECT county, lag_months, count(rate) AS month_count,
       if(month_count >= 3 AND min(rate) < max(rate) AND min(sales) < max(sales), corr(rate, sales), NULL)
           AS sales_correlation,
       if(month_count >= 3 AND min(rate) < max(rate) AND min(level) < max(level), corr(rate, level), NULL)
           AS price_correlation
FROM paired GROUP BY 1, 2
