-- Header drift, record widths and earlier copies of each delivered file.
WITH widths AS (SELECT file_id, list(width) AS widths FROM file_lines GROUP BY 1),
files AS (SELECT *, if(feed_kind = 'sold', sold_fields(), listing_fields()) AS expected FROM file_headers)
SELECT file_id, len(header)::INT AS header_cells,
       list_sort([n FOR n IN expected IF NOT list_contains(header, n)]) AS absent_fields,
       list_sort(list_distinct([n FOR n IN header IF NOT list_contains(expected, n)])) AS extra_names,
       list_sort(list_distinct([n FOR n IN header IF len([m FOR m IN header IF m = n]) > 1])) AS repeated_names,
       coalesce(len(widths), 0) AS record_count,
       coalesce(len([w FOR w IN widths IF w < len(header)]), 0) AS short_records,
       coalesce(len([w FOR w IN widths IF w > len(header)]), 0) AS long_records,
       nullif(min(file_id) OVER (PARTITION BY file_bytes), file_id) AS copy_of
FROM files LEFT JOIN widths USING (file_id)
