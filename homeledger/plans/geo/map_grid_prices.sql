-- Mapped home sales per grid square at three zoom levels.
SELECT cells_per_degree, floor(lat * cells_per_degree)::BIGINT AS grid_row,
       floor(lon * cells_per_degree)::BIGINT AS grid_column, count(*) AS sale_count, median(price) AS median_price,
       median(price_per_sqft) AS median_price_per_sqft, avg(lat) AS mean_latitude, avg(lon) AS mean_longitude
FROM (SELECT *, unnest([4, 32, 256]) AS cells_per_degree FROM home_sales WHERE located) GROUP BY ALL
