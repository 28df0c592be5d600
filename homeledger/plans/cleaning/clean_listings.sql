-- Each listing's latest row with its flags and the rate of the month it was listed.
SELECT listingkey, as_label(mlsstatus) AS mlsstatus, county AS countyorparish, listed AS listingcontractdate,
       asking AS listprice, area AS livingarea, listing_agent AS listagentfullname,
       strftime(listed, '%Y-%m') AS year_month, rate_30yr_fixed,
       (asking > 0) IS NOT TRUE AS invalid_list_price_flag, (area > 0) IS NOT TRUE AS invalid_living_area_flag,
       (listed > accepted OR listed > closed OR accepted > closed) IS TRUE AS negative_timeline_flag,
       NOT located AS invalid_coordinates_flag,
       listed IS NOT NULL AND NOT (invalid_list_price_flag OR invalid_living_area_flag OR negative_timeline_flag)
           AS usable
FROM listings LEFT JOIN month_rates m ON m.year_month = strftime(listed, '%Y-%m') WHERE is_latest
