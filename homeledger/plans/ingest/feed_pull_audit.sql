-- Page counts, record counts and the page to resume at, per pull.
WITH pages AS (
    SELECT pull_id, count(*) AS saved_pages, count(*) FILTER (NOT good) AS bad_pages,
           count(*) FILTER (good) - count(DISTINCT page_no) FILTER (good) AS repeated_pages,
           coalesce(list(page_no) FILTER (good), []) AS numbers,
           min(page_no) FILTER (good AND (body ->> '$."@odata.nextLink"') IS NULL) AS last_page
    FROM checked_pages GROUP BY 1
), gaps AS (
    SELECT *, list_min([n FOR n IN range(1, len(numbers) + 2) IF NOT list_contains(numbers, n)]) AS first_gap FROM pages
), records AS (
    SELECT pull_id, count(*) AS found, count(DISTINCT as_integer(key_text)) AS keys
    FROM (SELECT pull_id, cells['listingkey'] AS key_text FROM page_records) GROUP BY 1
)
SELECT pull_id, saved_pages, bad_pages, repeated_pages, coalesce(found, 0) AS record_count,
       coalesce(keys, 0) AS distinct_keys, (last_page < first_gap) IS TRUE AS is_complete,
       if(is_complete, NULL, first_gap)::INT AS resume_page
FROM gaps LEFT JOIN records USING (pull_id)
