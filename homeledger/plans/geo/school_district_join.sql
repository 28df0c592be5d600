-- The districts that contain each mapped home sale.
SELECT listingkey, min(district_id) FILTER (district_level = 'Unified') AS unified_district_id,
       min(district_id) FILTER (district_level = 'High') AS high_district_id,
       min(district_id) FILTER (district_level = 'Elementary') AS elementary_district_id,
       count(district_id) AS district_count
FROM home_sales LEFT JOIN district_sales USING (listingkey) WHERE located GROUP BY 1
