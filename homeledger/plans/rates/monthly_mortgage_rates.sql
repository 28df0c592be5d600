-- The mean rate of each month in the series.
SELECT year_month, rate_30yr_fixed FROM month_rates
