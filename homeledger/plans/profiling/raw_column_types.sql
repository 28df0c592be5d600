-- The kinds of cell in each text field, and the narrowest type that holds them all.
WITH counts AS (
    SELECT column_name, count(ready) AS total, count(cell) AS present, count(as_integer(cell)) AS integer_count,
           count(as_number(cell)) AS number_count, count(as_boolean(cell)) AS boolean_count
    FROM history_columns LEFT JOIN sold_cells USING (column_name) WHERE column_name <> 'listingkey' GROUP BY 1
)
SELECT column_name,
       CASE WHEN present = 0 THEN 'double' WHEN integer_count = total THEN 'bigint'
            WHEN number_count = present THEN 'double' WHEN boolean_count = present THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       total - present AS missing_count, integer_count, number_count, boolean_count,
       present - number_count - boolean_count AS other_count
FROM counts
