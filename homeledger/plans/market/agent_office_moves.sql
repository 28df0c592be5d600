-- Changes of an agent's main office from one active quarter to the next.
WITH counts AS (
    SELECT listing_agent, date_trunc('quarter', listed) AS period, as_folded(listofficename) AS to_office, count(*) AS n
    FROM home_listings WHERE listing_agent <> 'Unknown Unknown' AND to_office IS NOT NULL GROUP BY ALL
), main AS (
    FROM counts QUALIFY row_number() OVER (PARTITION BY listing_agent, period ORDER BY n DESC, to_office) = 1
)
SELECT from_office, to_office, count(*) AS moves, count(DISTINCT listing_agent) AS agents,
       sum(n)::BIGINT AS listings_after
FROM (SELECT *, lag(to_office) OVER (PARTITION BY listing_agent ORDER BY period) AS from_office FROM main)
WHERE from_office <> to_office GROUP BY ALL
