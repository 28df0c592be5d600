-- Each sale's point as given, with its sign restored, or at its zip's centre.
WITH centres AS (
    SELECT zip, median(lat) AS mid_lat, median(lon) AS mid_lon
    FROM sold WHERE is_latest AND located GROUP BY 1 HAVING count(*) >= 3
), placed AS (
    SELECT listingkey, mid_lat, mid_lon,
           CASE WHEN located THEN 'given' WHEN lat BETWEEN 32 AND 42.5 AND lon BETWEEN 114 AND 124.5 THEN 'sign'
                WHEN mid_lat IS NOT NULL THEN 'zip' ELSE 'none' END AS coordinate_source,
           if(coordinate_source IN ('given', 'sign'), lat, mid_lat) AS latitude,
           if(coordinate_source IN ('given', 'sign'), -abs(lon), mid_lon) AS longitude
    FROM sold LEFT JOIN centres USING (zip) WHERE is_latest
)
SELECT * EXCLUDE (mid_lat, mid_lon), (2 * 6371000 * asin(sqrt(
    sin(radians(latitude - mid_lat) / 2) ** 2
    + cos(radians(latitude)) * cos(radians(mid_lat)) * sin(radians(longitude - mid_lon) / 2) ** 2
)) > 25000) IS TRUE AS misplaced
FROM placed
