-- Ready rows against the interquartile fences of their property type.
WITH quartiles AS (
    SELECT *, quantile_cont(price, [0.25, 0.75]) OVER kind AS p, quantile_cont(area, [0.25, 0.75]) OVER kind AS a,
           quantile_cont(days, [0.25, 0.75]) OVER kind AS d
    FROM sold WHERE ready WINDOW kind AS (PARTITION BY as_cell(propertytype))
)
SELECT listingkey, pulled_at, as_cell(propertytype) AS propertytype,
       price AS closeprice, area AS livingarea, days AS daysonmarket,
       price NOT BETWEEN p[1] - 1.5 * (p[2] - p[1]) AND p[2] + 1.5 * (p[2] - p[1]) AS price_outlier,
       area NOT BETWEEN a[1] - 1.5 * (a[2] - a[1]) AND a[2] + 1.5 * (a[2] - a[1]) AS area_outlier,
       days NOT BETWEEN d[1] - 1.5 * (d[2] - d[1]) AND d[2] + 1.5 * (d[2] - d[1]) AS days_outlier,
       NOT (price_outlier OR area_outlier OR days_outlier) AS kept
FROM quartiles
