-- Home sales with their ratios, durations and rate.
SELECT listingkey, county, town AS city, subtype, zip, closed AS closedate, year_month, price, area, price_per_sqft,
       price / if(asking > 0, asking, NULL) AS close_to_list,
       price / if(first_asking > 0, first_asking, NULL) AS close_to_original,
       (accepted - listed)::INT AS days_to_contract, (closed - accepted)::INT AS days_to_close, rate_30yr_fixed
FROM home_sales LEFT JOIN month_rates USING (year_month)
