-- Each listing's latest state and its price cuts.
WITH summed AS (
    SELECT listingkey, count(*) AS versions, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen,
           last(status ORDER BY pulled_at) AS status, last(asking ORDER BY pulled_at) AS listprice,
           coalesce(list(asking ORDER BY pulled_at) FILTER (asking > 0), []) AS prices
    FROM (SELECT DISTINCT listingkey, pulled_at, status, asking FROM listings) GROUP BY 1
)
SELECT * EXCLUDE (prices), prices[1] AS first_price,
       len([i FOR i IN range(1, len(prices)) IF prices[i + 1] < prices[i]]) AS price_cuts
FROM summed
