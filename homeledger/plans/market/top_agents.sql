-- The ten agents with the most volume per side and county.
WITH sides AS (
    SELECT county, price, unnest(['listing', 'buyer']) AS side, unnest([listing_agent, buyer_agent]) AS agent
    FROM home_sales
), agents AS (
    SELECT side, county, agent, count(*) AS sale_count, sum(price) AS volume, median(price) AS median_price,
           sum(price) / sum(sum(price)) OVER (PARTITION BY side, county) AS volume_share
    FROM sides GROUP BY side, county, agent
)
SELECT side, county,
       (row_number() OVER (PARTITION BY side, county ORDER BY round(volume, 2) DESC, sale_count DESC, agent))::INT
           AS agent_rank,
       agent, sale_count, volume, median_price, volume_share
FROM agents WHERE agent <> 'Unknown Unknown' QUALIFY agent_rank <= 10
