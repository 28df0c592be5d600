-- The rate in force when each offer was accepted, and the level payment at that rate.
WITH daily AS (SELECT day, avg(rate) AS weekly_rate FROM rate_days WHERE rate IS NOT NULL GROUP BY 1)
SELECT listingkey, price, coalesce(accepted, closed) AS lock_date, day AS rate_date, weekly_rate,
       CASE WHEN weekly_rate > 0
            THEN 0.8 * price * weekly_rate / 1200 / (1 - pow(1 + weekly_rate / 1200, -360)) END AS monthly_payment
FROM home_sales LEFT JOIN daily ON day BETWEEN coalesce(accepted, closed) - 14 AND coalesce(accepted, closed)
QUALIFY row_number() OVER (PARTITION BY listingkey ORDER BY day DESC) = 1
