-- A year's median rent over the median price, per zip and bedroom count.
SELECT zip, least(floor(beds), 5)::INT AS bedrooms,
       count(*) FILTER (propertytype = 'Residential') AS sale_count,
       count(*) FILTER (propertytype = 'ResidentialLease') AS lease_count,
       median(price) FILTER (propertytype = 'Residential') AS median_price,
       median(price) FILTER (propertytype = 'ResidentialLease') AS median_rent,
       12 * median_rent / median_price AS gross_yield
FROM sold WHERE is_latest AND ready AND zip IS NOT NULL AND beds IS NOT NULL
GROUP BY 1, 2 HAVING sale_count >= 3 AND lease_count >= 3
