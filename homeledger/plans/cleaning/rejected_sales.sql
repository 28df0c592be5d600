-- The sold rows that are not ready, with their blocking flags.
SELECT listingkey, source_month, pulled_at,
       as_cell(closedate) AS closedate, as_cell(closeprice) AS closeprice, as_cell(livingarea) AS livingarea,
       list_filter([
           if(invalid_bathrooms_flag, 'invalid_bathrooms_flag', NULL),
           if(invalid_bedrooms_flag, 'invalid_bedrooms_flag', NULL),
           if(invalid_close_price_flag, 'invalid_close_price_flag', NULL),
           if(invalid_days_on_market_flag, 'invalid_days_on_market_flag', NULL),
           if(invalid_living_area_flag, 'invalid_living_area_flag', NULL),
           if(missing_close_date_flag, 'missing_close_date_flag', NULL),
           if(missing_listing_contract_date_flag, 'missing_listing_contract_date_flag', NULL),
           if(negative_timeline_flag, 'negative_timeline_flag', NULL),
           if(sold_status_not_closed_flag, 'sold_status_not_closed_flag', NULL)
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM sold_flags WHERE NOT ready
