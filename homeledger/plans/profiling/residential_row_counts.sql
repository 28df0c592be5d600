-- Rows of both histories before and after the Residential filter.
SELECT 'sold' AS feed_kind, count(*) AS unfiltered_rows,
       count(*) FILTER (propertytype = 'Residential') AS residential_rows
FROM sold_history
UNION ALL SELECT 'listings', count(*), count(*) FILTER (propertytype = 'Residential') FROM listing_history
