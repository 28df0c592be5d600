-- Every row of both histories and both pulls.
SELECT if(origin LIKE 'sold%', 'sold', 'listings') AS feed_kind, listingkey, source_month, pulled_at,
       as_cell(mlsstatus) AS mlsstatus, as_cell(listingcontractdate) AS listingcontractdate,
       as_cell(closedate) AS closedate, as_cell(listprice) AS listprice, as_cell(closeprice) AS closeprice,
       as_cell(unparsedaddress) AS unparsedaddress, as_cell(listagentemail) AS listagentemail,
       as_cell(originatingsystemname) AS originatingsystemname
FROM raw_rows
