-- The best tier of each distinct sold version.
SELECT DISTINCT listingkey, pulled_at,
       CASE WHEN ready AND located THEN 'geo_valid' WHEN ready THEN 'analysis_ready' ELSE 'flagged' END AS tier,
       closed AS closedate, price AS closeprice, year_month, rate_30yr_fixed
FROM sold LEFT JOIN month_rates USING (year_month)
