-- Twelve statistics of three fields over Residential sold rows.
WITH numbers AS (
    SELECT column_name, as_number(cell) AS x
    FROM history_columns LEFT JOIN (FROM sold_cells WHERE residential) USING (column_name)
    WHERE column_name IN ('closeprice', 'livingarea', 'daysonmarket')
), figures AS (
    SELECT column_name,
           unnest(['count', 'mean', 'std', 'min', 'max', '1%', '5%', '25%', '50%', '75%', '95%', '99%']) AS statistic,
           unnest(list_concat([count(x), avg(x), stddev_samp(x), min(x), max(x)],
                              quantile_cont(x, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]))) AS figure
    FROM numbers GROUP BY 1
)
SELECT statistic, max(figure) FILTER (column_name = 'closeprice') AS closeprice,
       max(figure) FILTER (column_name = 'livingarea') AS livingarea,
       max(figure) FILTER (column_name = 'daysonmarket') AS daysonmarket
FROM figures GROUP BY 1
