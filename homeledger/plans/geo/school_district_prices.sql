-- Prices in each district, and against each sale's county.
WITH premiums AS (
    SELECT listingkey, price, price_per_sqft / median(price_per_sqft) OVER (PARTITION BY county) AS premium
    FROM home_sales
)
SELECT district_id, district_name, count(price) AS sale_count, median(price) AS median_price,
       median(premium) AS median_premium
FROM school_districts LEFT JOIN district_sales USING (district_id) LEFT JOIN premiums USING (listingkey) GROUP BY ALL
