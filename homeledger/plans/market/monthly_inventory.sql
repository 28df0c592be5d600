-- Listings that start in a month or are on the market on its last day, and its sales.
WITH listing_months AS (
    SELECT county, listed, ended,
           unnest(generate_series(date_trunc('month', listed), ended::TIMESTAMP, INTERVAL 1 MONTH)) AS day
    FROM home_listings
), events AS (
    SELECT county, day, 'active' AS kind FROM listing_months WHERE last_day(day) < ended
    UNION ALL SELECT county, listed, 'new' FROM home_listings
    UNION ALL SELECT county, closed, 'sale' FROM home_sales
)
SELECT county, strftime(day, '%Y-%m') AS year_month, count(*) FILTER (kind = 'new') AS new_listings,
       count(*) FILTER (kind = 'active') AS active_listings, count(*) FILTER (kind = 'sale') AS closed_sales,
       active_listings / nullif(closed_sales, 0) AS months_of_supply
FROM events GROUP BY 1, 2
