-- Monthly and rolling median prices per city.
WITH sales AS (SELECT town AS city, year_month, year(closed) * 12 + month(closed) AS n, price FROM home_sales),
monthly AS (SELECT city, year_month, n, count(*) AS sale_count, median(price) AS median_price FROM sales GROUP BY ALL)
SELECT m.city, m.year_month, m.sale_count, m.median_price,
       count(*) AS rolling_count, median(s.price) AS rolling_median_price,
       m.median_price / a.median_price AS month_ratio, m.median_price / b.median_price AS year_ratio
FROM monthly m
JOIN sales s ON s.city = m.city AND s.n BETWEEN m.n - 2 AND m.n
LEFT JOIN monthly a ON a.city = m.city AND a.n = m.n - 1
LEFT JOIN monthly b ON b.city = m.city AND b.n = m.n - 12
GROUP BY ALL
