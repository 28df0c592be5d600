-- Every sold row with the rate of its closing month.
SELECT listingkey, pulled_at, as_cell(propertytype) AS propertytype, as_cell(closeprice) AS closeprice,
       closed AS closedate, year_month, rate_30yr_fixed
FROM sold LEFT JOIN month_rates USING (year_month)
