-- Each resale with the sale before it.
SELECT *, (closedate - previous_closedate)::INT AS held_days, price / previous_price AS price_ratio,
       held_days <= 180 AS quick_resale
FROM resales
