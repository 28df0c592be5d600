-- An address's listings, chained while the pauses are at most 30 days.
WITH reached AS (
    SELECT *, max(ended) OVER (
        PARTITION BY address ORDER BY listed, listingkey ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM home_listings WHERE address IS NOT NULL
), chained AS (
    SELECT *, count(*) FILTER (listed - reach > 30) OVER (PARTITION BY address ORDER BY listed, listingkey) AS chain,
           range(listed - DATE '2000-01-01', ended - DATE '2000-01-01') AS market_days
    FROM reached
)
SELECT first(listingkey ORDER BY listed, listingkey) AS first_listingkey,
       last(listingkey ORDER BY listed, listingkey) AS last_listingkey, count(*) AS listings,
       min(listed) AS chain_start, max(ended) AS chain_end,
       len(list_distinct(flatten(list(market_days)))) AS days_on_market,
       last(status ORDER BY listed, listingkey) AS last_status
FROM chained GROUP BY address, chain
