-- Rows and columns before and after cleaning.
SELECT unnest(['initial_rows', 'removed_rows', 'cleaned_rows', 'geo_valid_rows',
               'initial_columns', 'dropped_columns', 'final_columns']) AS metric,
       unnest([total, total - kept, kept, mapped, 84, dropped, 106 - dropped]) AS metric_value
FROM (
    SELECT count(*) AS total, count(*) FILTER (ready) AS kept, count(*) FILTER (ready AND located) AS mapped,
           (SELECT count(*) FROM dropped_columns) AS dropped
    FROM sold
)
