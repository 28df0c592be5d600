-- Stored and pulled rows for every month in each feed's range.
WITH counts AS (
    SELECT if(origin LIKE 'sold%', 'sold', 'listings') AS feed_kind, source_month,
           count(*) FILTER (origin LIKE '%history') AS kept, count(*) FILTER (origin LIKE '%pulls') AS pulled,
           count(DISTINCT listingkey) AS keys, count(DISTINCT (listingkey, pulled_at)) AS versions
    FROM raw_rows WHERE regexp_full_match(source_month, '[0-9]{4}(0[1-9]|1[0-2])') AND source_month >= '0001'
    GROUP BY ALL
), calendar AS (
    SELECT feed_kind, strftime(unnest(generate_series(
        strptime(min(source_month), '%Y%m'), strptime(max(source_month), '%Y%m'), INTERVAL 1 MONTH
    )), '%Y%m') AS source_month
    FROM counts GROUP BY 1
)
SELECT feed_kind, source_month, coalesce(kept, 0) AS stored_rows, coalesce(pulled, 0) AS pulled_rows,
       coalesce(keys, 0) AS listings, coalesce(versions - keys, 0) AS extra_versions,
       coalesce(kept + pulled - versions, 0) AS repeated_rows, keys IS NULL AS gap
FROM calendar LEFT JOIN counts USING (feed_kind, source_month)
