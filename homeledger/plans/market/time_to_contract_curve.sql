-- The Kaplan-Meier curve of days until an accepted offer, per county.
WITH steps AS (
    SELECT county, (ended - listed)::INT AS duration_days,
           (sum(count(*)) OVER (PARTITION BY county ORDER BY duration_days DESC))::BIGINT AS at_risk,
           count(accepted) AS contracts
    FROM home_listings GROUP BY 1, 2
)
SELECT *, product(1 - contracts / at_risk) OVER (PARTITION BY county ORDER BY duration_days) AS waiting_share
FROM steps WHERE contracts > 0
