-- The five nearest similar earlier sales of each mapped home sale.
WITH mapped AS (FROM home_sales WHERE located), pairs AS (
    SELECT s.listingkey, c.listingkey AS comp_listingkey, round(2 * 6371000 * asin(sqrt(
               sin(radians(c.lat - s.lat) / 2) ** 2
               + cos(radians(c.lat)) * cos(radians(s.lat)) * sin(radians(c.lon - s.lon) / 2) ** 2
           )))::INT AS distance_m,
           c.closed AS comp_closedate, c.price_per_sqft AS comp_price_per_sqft
    FROM mapped s JOIN mapped c ON c.subtype = s.subtype AND c.lat BETWEEN s.lat - 0.01 AND s.lat + 0.01
    WHERE s.closed - c.closed BETWEEN 1 AND 180 AND c.area BETWEEN 0.75 * s.area AND 1.25 * s.area
)
SELECT listingkey,
       (row_number() OVER (PARTITION BY listingkey ORDER BY distance_m, comp_closedate DESC, comp_listingkey))::INT
           AS comp_rank,
       * EXCLUDE (listingkey)
FROM pairs WHERE distance_m <= 1000 QUALIFY comp_rank <= 5
