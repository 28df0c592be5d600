-- Home sales per month, over the delivered files and the saved pages together.
WITH texts AS (
    SELECT pulled_at, from_page, source_id, record_no, cells['listingkey'] AS key, cells['propertytype'] AS kind,
           cells['mlsstatus'] AS status, cells['closeprice'] AS paid, cells['listprice'] AS asked,
           cells['livingarea'] AS size, cells['daysonmarket'] AS waited, cells['bedroomstotal'] AS beds,
           cells['bathroomstotalinteger'] AS baths, cells['listingcontractdate'] AS listed,
           cells['purchasecontractdate'] AS accepted, cells['closedate'] AS closed
    FROM (
        SELECT feed_kind, pulled_at, false AS from_page, file_id AS source_id, record_no, cells FROM file_records
        UNION ALL SELECT feed_kind, pulled_at, true, page_id, record_no, cells FROM requested_records
    )
    WHERE feed_kind = 'sold'
), newest AS (
    FROM texts WHERE as_integer(key) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY as_integer(key) ORDER BY pulled_at DESC, from_page DESC, source_id DESC, record_no DESC
    ) = 1
), sales AS (
    SELECT from_page, strftime(as_date(closed), '%Y-%m') AS year_month, as_amount(paid) AS price,
           as_amount(asked) AS asking, as_amount(size) AS area, as_amount(waited) AS days
    FROM newest
    WHERE kind = 'Residential' AND price > 0 AND area > 0 AND days >= 0
      AND coalesce(as_amount(beds), 0) >= 0 AND coalesce(as_amount(baths), 0) >= 0
      AND coalesce(as_date(accepted), as_date(listed)) BETWEEN as_date(listed) AND as_date(closed)
      AND lower(as_label(status)) IN ('closed', 'sold')
)
SELECT year_month, count(*) AS sale_count, count(*) FILTER (from_page) AS appended_sales, sum(price) AS volume,
       median(price) AS median_price, median(price / area) AS median_price_per_sqft,
       median(days) AS median_days_on_market, avg((price > asking)::INT) FILTER (asking > 0) AS above_list_share,
       rate_30yr_fixed
FROM sales LEFT JOIN month_rates USING (year_month) GROUP BY ALL
