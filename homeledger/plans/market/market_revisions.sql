-- The home sales known at each month's end, compared with those of the month of pulling before.
WITH pull_months AS (
    SELECT pull_month, row_number() OVER (ORDER BY pull_month) AS turn
    FROM (SELECT DISTINCT strftime(pull_date, '%Y-%m') AS pull_month FROM sold)
), known AS (
    SELECT turn, listingkey, year_month, price
    FROM sold JOIN pull_months ON strftime(pull_date, '%Y-%m') <= pull_month
    QUALIFY row_number() OVER (PARTITION BY turn, listingkey ORDER BY pulled_at DESC) = 1
        AND ready AND propertytype = 'Residential'
), compared AS (
    FROM known
    FULL JOIN (SELECT turn + 1 AS turn, listingkey, year_month, price AS old_price FROM known)
    USING (turn, listingkey, year_month)
)
SELECT year_month, pull_month, count(*) FILTER (old_price IS NULL) AS added_sales,
       count(*) FILTER (price IS NULL) AS removed_sales, count(*) FILTER (price <> old_price) AS repriced_sales,
       count(price) AS sale_count, sum(price) AS volume, median(price) AS median_price
FROM compared JOIN pull_months USING (turn)
GROUP BY ALL HAVING added_sales + removed_sales + repriced_sales > 0
