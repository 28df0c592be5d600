-- The quality rules applied to each sold file under its own header.
WITH files AS (
    SELECT file_id, header,
           [n FOR n IN ['standardstatus', 'mlsstatus'] IF list_contains(header, n)][1] AS status_column,
           list_has_all(header, ['latitude', 'longitude']) AS mappable
    FROM file_headers WHERE feed_kind = 'sold'
), texts AS (
    SELECT file_id, if(status_column IS NULL, 'closed', cells[status_column]) AS status,
           cells['closeprice'] AS price, cells['livingarea'] AS area, cells['daysonmarket'] AS days,
           cells['bedroomstotal'] AS beds, cells['bathroomstotalinteger'] AS baths,
           if(mappable, cells['latitude'], NULL) AS lat, if(mappable, cells['longitude'], NULL) AS lon,
           cells['listingcontractdate'] AS listed, cells['purchasecontractdate'] AS accepted,
           cells['closedate'] AS closed
    FROM file_records JOIN files USING (file_id)
), judged AS (
    SELECT file_id, lower(as_label(status)) IN ('closed', 'sold') AS is_closed,
           is_closed AND as_amount(price) > 0 AND as_amount(area) > 0 AND as_amount(days) >= 0
           AND coalesce(as_amount(beds), 0) >= 0 AND coalesce(as_amount(baths), 0) >= 0
           AND coalesce(as_date(accepted), as_date(listed)) BETWEEN as_date(listed) AND as_date(closed) AS ready,
           as_amount(lat) BETWEEN 32 AND 42.5 AND as_amount(lon) BETWEEN -124.5 AND -114 AS located,
           as_amount(lat) = 0 OR as_amount(lon) = 0 AS zero, closed IS NOT NULL AND as_date(closed) IS NULL AS failed
    FROM texts
)
SELECT file_id, status_column, count(is_closed) AS row_count, count(*) FILTER (ready) AS ready_rows,
       count(*) FILTER (ready AND located) AS geo_valid_rows, count(*) FILTER (NOT is_closed) AS not_closed_rows,
       count(*) FILTER (zero) AS zero_coordinate_rows,
       if(list_contains(header, 'closedate'), count(*) FILTER (failed), NULL) AS close_date_failures
FROM files LEFT JOIN judged USING (file_id) GROUP BY file_id, status_column, header
