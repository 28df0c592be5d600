-- Type and number of values of each column of the analysis-ready tier.
WITH typed AS (
    SELECT column_name,
           CASE WHEN column_name LIKE 'listingkey%' THEN 'bigint' WHEN column_name LIKE '%yn' THEN 'boolean'
                WHEN list_contains(date_fields(), column_name) THEN 'date'
                WHEN list_contains(numeric_fields(), column_name) THEN 'double' ELSE 'string' END AS dtype
    FROM history_columns ANTI JOIN dropped_columns USING (column_name)
), tier AS (FROM sold LEFT JOIN month_rates USING (year_month) WHERE ready)
SELECT column_name, dtype AS dtype_after_cleaning,
       CASE WHEN list_contains(category_fields(), column_name) OR column_name = 'listagentfullname' THEN count(ready)
            WHEN dtype = 'bigint' THEN count(as_integer(cell)) WHEN dtype = 'boolean' THEN count(as_boolean(cell))
            WHEN dtype = 'date' THEN count(as_date(cell)) WHEN dtype = 'double' THEN count(as_amount(cell))
            ELSE count(cell) END AS non_null_count
FROM typed LEFT JOIN (FROM sold_cells WHERE ready) USING (column_name) GROUP BY column_name, dtype
UNION ALL SELECT unnest(['year_month', 'buyeragentfullname']), 'string', count(*) FROM tier
UNION ALL SELECT 'rate_30yr_fixed', 'double', count(rate_30yr_fixed) FROM tier
UNION ALL SELECT flag, 'boolean', (SELECT count(*) FROM tier) FROM flag_totals
