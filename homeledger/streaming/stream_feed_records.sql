-- Each pull's last copy of every record it asked for.
WITH texts AS (
    SELECT *, cells['listingkey'] AS key_text, cells['listingcontractdate'] AS listed, cells['closedate'] AS closed,
           cells['listprice'] AS asking, cells['closeprice'] AS price
    FROM requested_records
)
SELECT pull_id, as_integer(key_text) AS listingkey, page_id, feed_kind, source_month,
       cells['mlsstatus'] AS mlsstatus, cells['propertytype'] AS propertytype, as_date(listed) AS listingcontractdate,
       as_date(closed) AS closedate, as_amount(asking) AS listprice, as_amount(price) AS closeprice
FROM texts WHERE listingkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pull_id, listingkey ORDER BY pulled_at DESC, page_id DESC, record_no DESC) = 1
