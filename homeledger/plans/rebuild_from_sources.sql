-- Rows per source month and tier, over the delivered files and the saved pages together.
WITH texts AS (
    SELECT feed_kind, source_month, cells['propertytype'] AS kind, cells['mlsstatus'] AS status,
           cells['closeprice'] AS price, cells['livingarea'] AS area, cells['daysonmarket'] AS days,
           cells['bedroomstotal'] AS beds, cells['bathroomstotalinteger'] AS baths, cells['latitude'] AS lat,
           cells['longitude'] AS lon, cells['listingcontractdate'] AS listed,
           cells['purchasecontractdate'] AS accepted, cells['closedate'] AS closed
    FROM (SELECT feed_kind, source_month, cells FROM file_records
          UNION ALL SELECT feed_kind, source_month, cells FROM requested_records)
    WHERE feed_kind IN ('sold', 'listings')
), judged AS (
    SELECT source_month, feed_kind = 'sold' AS is_sale, kind, as_amount(price) AS amount,
           strftime(as_date(closed), '%Y-%m') AS year_month,
           is_sale AND amount > 0 AND as_amount(area) > 0 AND as_amount(days) >= 0
           AND coalesce(as_amount(beds), 0) >= 0 AND coalesce(as_amount(baths), 0) >= 0
           AND coalesce(as_date(accepted), as_date(listed)) BETWEEN as_date(listed) AND as_date(closed)
           AND lower(as_label(status)) IN ('closed', 'sold') AS ready,
           as_amount(lat) BETWEEN 32 AND 42.5 AND as_amount(lon) BETWEEN -124.5 AND -114 AS located
    FROM texts
)
SELECT source_month, count(*) FILTER (NOT is_sale) AS listing_rows, count(*) FILTER (is_sale) AS sold_rows,
       count(*) FILTER (is_sale AND kind = 'Residential') AS residential_rows,
       count(*) FILTER (is_sale AND rate_30yr_fixed IS NULL) AS rows_without_rate,
       count(*) FILTER (ready) AS ready_rows, count(*) FILTER (ready AND located) AS geo_valid_rows,
       sum(amount) FILTER (ready) AS ready_volume
FROM judged LEFT JOIN month_rates USING (year_month) GROUP BY 1
