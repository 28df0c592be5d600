-- The pulled listings, and the stored ones of all other months.
SELECT if(origin = 'listing_pulls', 'pull', 'history') AS origin, listingkey, source_month, pulled_at,
       as_cell(mlsstatus) AS mlsstatus, as_cell(listingcontractdate) AS listingcontractdate,
       as_cell(listprice) AS listprice, as_cell(closeprice) AS closeprice, as_cell(listofficename) AS listofficename
FROM raw_rows r
WHERE r.origin = 'listing_pulls'
   OR r.origin = 'listing_history' AND source_month NOT IN (SELECT source_month FROM listing_pulls)
