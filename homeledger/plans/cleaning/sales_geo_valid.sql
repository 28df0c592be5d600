-- The ready sold rows with usable coordinates.
SELECT listingkey, pulled_at, as_cell(propertytype) AS propertytype, county AS countyorparish, town AS city,
       closed AS closedate, price AS closeprice, area AS livingarea, lat AS latitude, lon AS longitude
FROM sold WHERE ready AND located
