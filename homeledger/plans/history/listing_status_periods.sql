-- Runs of versions with equal status and price.
WITH versions AS (
    SELECT listingkey, pulled_at, status, asking FROM read_rows WHERE origin LIKE 'listing%'
    QUALIFY row_number() OVER (PARTITION BY listingkey, pulled_at ORDER BY origin DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY listingkey ORDER BY pulled_at)
              - row_number() OVER (PARTITION BY listingkey, status, asking ORDER BY pulled_at) AS run
    FROM versions
)
SELECT listingkey, min(pulled_at) AS valid_from,
       lead(min(pulled_at)) OVER (PARTITION BY listingkey ORDER BY min(pulled_at)) AS valid_to,
       status, asking AS listprice, count(*) AS versions
FROM runs GROUP BY listingkey, status, asking, run
