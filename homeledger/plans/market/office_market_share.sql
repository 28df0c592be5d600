-- Sides and share of volume per county, year and office.
WITH sides AS (
    SELECT county, year(closed)::INT AS close_year, price, listing_office = buyer_office AS in_house,
           unnest([true, false]) AS lists, unnest([listing_office, buyer_office]) AS office
    FROM home_sales
), offices AS (
    SELECT county, close_year, office, count(*) FILTER (lists) AS listing_sides,
           count(*) FILTER (NOT lists) AS buyer_sides, count(*) FILTER (in_house) // 2 AS in_house_sales,
           sum(price) AS volume, sum(price) / sum(sum(price)) OVER (PARTITION BY county, close_year) AS market_share,
           (rank() OVER (PARTITION BY county, close_year ORDER BY count(*) DESC))::INT AS side_rank
    FROM sides GROUP BY county, close_year, office
)
SELECT *, sum(market_share ** 2) OVER (PARTITION BY county, close_year) AS market_concentration FROM offices
