-- Tables that the jobs' DuckDB statements share. See statements.py for as_amount() and its kin.
WITH
rate_days AS NOT MATERIALIZED (
    SELECT as_date(observation_date) AS day, as_number(rate_text) AS rate FROM mortgage_rates
),
month_rates AS (
    SELECT strftime(day, '%Y-%m') AS year_month, avg(rate) AS rate_30yr_fixed
    FROM rate_days WHERE day IS NOT NULL GROUP BY 1
),

-- Saved feed pages, and the objects in the good ones.
checked_pages AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(page_json) THEN page_json END AS body,
           coalesce(json_type(body) = 'OBJECT', false) AS good
    FROM feed_pages
),
page_items AS (
    SELECT * EXCLUDE (items), unnest(items) AS record, generate_subscripts(items, 1) AS record_no
    FROM (SELECT * EXCLUDE (page_json, body), json_extract(body, '$.value[*]') AS items FROM checked_pages WHERE good)
),
page_records AS (
    SELECT *, map_from_entries([(lower(name), record ->> name) FOR name IN json_keys(record)]) AS cells
    FROM page_items WHERE json_type(record) = 'OBJECT'
),
requested_records AS (
    SELECT * EXCLUDE (day)
    FROM (
        SELECT *, CASE WHEN feed_kind = 'listings' THEN cells['listingcontractdate']
                       WHEN feed_kind = 'sold' AND cells['mlsstatus'] = 'Closed' THEN cells['closedate'] END AS day
        FROM page_records
    )
    WHERE strftime(as_date(day), '%Y%m') = source_month
),

-- Delivered files, cell by cell. Percent-encoding turns each Latin-1 byte into its UTF-8 form.
file_texts AS (
    SELECT file_id, ltrim(CASE WHEN text_encoding = 'UTF-8' THEN decode(file_bytes) ELSE url_decode(array_to_string(
        [if(code < 128, printf('%%%02X', code), url_encode(chr(code)))
         FOR code IN [('0x' || digits)::INT FOR digits IN regexp_extract_all(hex(file_bytes), '..')]], ''
    )) END, chr(65279)) AS content
    FROM extract_files
),
file_tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM (
        SELECT file_id, regexp_extract_all(content || chr(10), '("([^"]|"")*"\r?|[^,\n]*)[,\n]') AS tokens
        FROM file_texts
    )
),
file_cells AS (
    SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no, place,
           if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS content
    FROM (
        SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY token_no) AS place
        FROM (
            SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS raw, count(*) FILTER (token LIKE '%' || chr(10)) OVER (
                PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
            FROM file_tokens
        )
    )
    WHERE NOT (place = 1 AND regexp_full_match(token, '\r?\n'))
),
file_names AS (
    SELECT file_id, place,
           lower(regexp_replace(replace(content, chr(65279), ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS name
    FROM file_cells WHERE record_no = 0
),
file_headers AS (
    SELECT f.*, coalesce((SELECT list(name ORDER BY place) FROM file_names n WHERE n.file_id = f.file_id), []) AS header
    FROM extract_files f
),
file_lines AS (
    SELECT file_id, record_no, count(*) AS width,
           map_from_entries(list((name, as_cell(content))) FILTER (name IS NOT NULL)) AS cells
    FROM file_cells
    LEFT JOIN (SELECT file_id, name, min(place) AS place FROM file_names GROUP BY ALL) USING (file_id, place)
    WHERE record_no > 0 GROUP BY file_id, record_no
),
file_records AS (
    SELECT file_id, feed_kind, source_month, pulled_at, record_no, header, cells
    FROM file_lines JOIN file_headers USING (file_id) WHERE width <= len(header)
),

-- The rows of every origin, with what the rules need read from them.
raw_rows AS NOT MATERIALIZED (
    SELECT 'sold_history' AS origin, * FROM sold_history
    UNION ALL BY NAME SELECT 'listing_history' AS origin, * FROM listing_history
    UNION ALL BY NAME SELECT 'sold_pulls' AS origin, * FROM sold_pulls
    UNION ALL BY NAME SELECT 'listing_pulls' AS origin, * FROM listing_pulls
),
read_rows AS (
    SELECT *, strftime(closed, '%Y-%m') AS year_month, price / nullif(area, 0) AS price_per_sqft,
           coalesce(price > 0 AND area > 0 AND days >= 0 AND coalesce(beds, 0) >= 0 AND coalesce(baths, 0) >= 0
                    AND status IN ('closed', 'sold'), false) AS sound,
           sound AND coalesce(coalesce(accepted, listed) BETWEEN listed AND closed, false) AS ready,
           coalesce(lat BETWEEN 32 AND 42.5 AND lon BETWEEN -124.5 AND -114, false) AS located,
           row_number() OVER (PARTITION BY origin, listingkey ORDER BY pulled_at DESC) = 1 AS is_latest
    FROM (
        SELECT *, as_amount(closeprice) AS price, as_amount(livingarea) AS area, as_amount(daysonmarket) AS days,
               as_amount(listprice) AS asking, as_amount(originallistprice) AS first_asking,
               as_amount(bedroomstotal) AS beds, as_amount(bathroomstotalinteger) AS baths,
               as_amount(latitude) AS lat, as_amount(longitude) AS lon,
               as_date(listingcontractdate) AS listed, as_date(purchasecontractdate) AS accepted,
               as_date(closedate) AS closed, as_date(contractstatuschangedate) AS changed,
               make_timestamp(epoch_us(pulled_at))::DATE AS pull_date, lower(as_label(mlsstatus)) AS status,
               as_label(countyorparish) AS county, as_label(city) AS town, as_label(propertysubtype) AS subtype,
               as_zip(postalcode) AS zip, as_zip(postalcode) || as_folded(unparsedaddress) AS address,
               as_label(listofficename) AS listing_office, as_label(buyerofficename) AS buyer_office,
               as_label(listagentfirstname) || ' ' || as_label(listagentlastname) AS listing_agent,
               as_label(buyeragentfirstname) || ' ' || as_label(buyeragentlastname) AS buyer_agent
        FROM raw_rows
    )
),
sold AS (SELECT * FROM read_rows WHERE origin = 'sold_history'),
listings AS (SELECT * FROM read_rows WHERE origin = 'listing_history'),
home_sales AS (SELECT * FROM sold WHERE is_latest AND ready AND propertytype = 'Residential'),
home_listings AS (
    SELECT *, coalesce(accepted, if(status <> 'active', changed, NULL), pull_date) AS ended
    FROM listings WHERE is_latest AND propertytype = 'Residential' AND listed <= ended
),

-- The sold history cell by cell, and its flags.
sold_cells AS (
    SELECT column_name, as_cell(raw) AS cell, month_text AS source_month, residential, ready
    FROM (
        SELECT COLUMNS(lambda name: list_contains(history_fields(), name))::VARCHAR,
               source_month AS month_text, propertytype = 'Residential' AS residential, ready
        FROM sold
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (month_text, residential, ready))))
),
history_columns AS (SELECT unnest(history_fields()) AS column_name),
dropped_columns AS (
    SELECT column_name, missing_pct,
           CASE WHEN missing_pct > 0.9::DOUBLE AND NOT list_contains(core_fields(), column_name)
                THEN 'more than 90% missing and not a core field'
                WHEN list_contains(private_fields(), column_name)
                THEN 'not needed for aggregate market analysis or privacy/metadata field' END AS reason
    FROM history_columns LEFT JOIN (
        SELECT column_name,
               count(*) FILTER (if(column_name = 'lotsizearea', as_amount(cell) IS NULL, cell IS NULL)) / count(*)
                   AS missing_pct
        FROM sold_cells GROUP BY 1
    ) USING (column_name)
    WHERE reason IS NOT NULL
),
sold_flags AS (
    SELECT *, false AS closedate_parse_failed_flag,
           as_cell(purchasecontractdate) IS NOT NULL AND accepted IS NULL AS purchasecontractdate_parse_failed_flag,
           as_cell(listingcontractdate) IS NOT NULL AND listed IS NULL AS listingcontractdate_parse_failed_flag,
           as_cell(contractstatuschangedate) IS NOT NULL AND changed IS NULL
               AS contractstatuschangedate_parse_failed_flag,
           (price > 0) IS NOT TRUE AS invalid_close_price_flag,
           (area > 0) IS NOT TRUE AS invalid_living_area_flag,
           (days >= 0) IS NOT TRUE AS invalid_days_on_market_flag,
           (beds < 0) IS TRUE AS invalid_bedrooms_flag,
           (baths < 0) IS TRUE AS invalid_bathrooms_flag,
           closed IS NULL AS missing_close_date_flag,
           listed IS NULL AS missing_listing_contract_date_flag,
           (listed > closed) IS TRUE AS listing_after_close_flag,
           (accepted > closed) IS TRUE AS purchase_after_close_flag,
           (accepted < listed) IS TRUE AS purchase_before_listing_flag,
           (listed > closed OR accepted > closed OR accepted < listed) IS TRUE AS negative_timeline_flag,
           lat IS NULL OR lon IS NULL AS missing_coordinates_flag,
           (lat = 0 OR lon = 0) IS TRUE AS zero_coordinates_flag,
           (lon > 0) IS TRUE AS longitude_positive_flag,
           lat IS NOT NULL AND lon IS NOT NULL AND NOT located AS implausible_ca_coordinates_flag,
           NOT located AS invalid_coordinates_flag,
           status NOT IN ('closed', 'sold') AS sold_status_not_closed_flag
    FROM sold
),
flag_totals AS (
    SELECT flag, true_count, row_count, true_count / nullif(row_count, 0) AS true_pct
    FROM (SELECT count(nullif(COLUMNS('_flag$'), false)), count(*) AS row_count FROM sold_flags)
    UNPIVOT (true_count FOR flag IN (COLUMNS('_flag$')))
),

-- Resales, and the districts that contain each sale.
resales AS (
    SELECT listingkey, county, closed AS closedate, price, lag(listingkey) OVER home AS previous_listingkey,
           lag(closed) OVER home AS previous_closedate, lag(price) OVER home AS previous_price
    FROM (
        FROM home_sales WHERE address IS NOT NULL
        QUALIFY listingkey = min(listingkey) OVER (PARTITION BY address, closed)
    )
    WINDOW home AS (PARTITION BY address ORDER BY closed)
    QUALIFY previous_listingkey IS NOT NULL
),
district_edges AS (
    SELECT district_id, district_level, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
    FROM (
        SELECT district_id, district_level, [p FOR p IN points IF p.lon IS NOT NULL AND p.lat IS NOT NULL] AS ring
        FROM (SELECT *, unnest(rings) AS points FROM school_districts)
    )
),
district_sales AS (
    SELECT listingkey, district_id, district_level
    FROM home_sales s JOIN district_edges ON s.lat >= least(a.lat, b.lat) AND s.lat < greatest(a.lat, b.lat)
    WHERE located AND s.lon < a.lon + (s.lat - a.lat) * (b.lon - a.lon) / nullif(b.lat - a.lat, 0)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
