-- What became of each month's new listings.
WITH followed AS (
    SELECT county, strftime(listed, '%Y-%m') AS year_month,
           if(listingkey IN (SELECT listingkey FROM home_sales), 'sold', status) AS outcome,
           if(0 < asking AND asking < first_asking, asking / first_asking, NULL) AS cut
    FROM home_listings
)
SELECT county, year_month, count(*) AS listings, count(*) FILTER (outcome IN ('closed', 'sold')) AS sold,
       count(*) FILTER (outcome IN ('pending', 'activeundercontract')) AS under_contract,
       count(*) FILTER (outcome = 'active') AS still_active,
       listings - sold - under_contract - still_active AS off_market, sold / listings AS sell_through,
       count(cut) AS price_cuts, median(cut) AS median_cut_ratio
FROM followed GROUP BY 1, 2
