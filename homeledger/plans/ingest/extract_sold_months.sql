-- The records that the good sold pages were asked for, typed.
WITH texts AS (
    SELECT page_id, source_month,
           cells['buyeragentaor'] AS buyeragentaor, cells['listagentaor'] AS listagentaor,
           cells['flooring'] AS flooring, cells['viewyn'] AS viewyn, cells['poolprivateyn'] AS poolprivateyn,
           cells['originallistprice'] AS originallistprice, cells['listingkey'] AS listingkey,
           cells['closedate'] AS closedate, cells['closeprice'] AS closeprice,
           cells['listagentfirstname'] AS listagentfirstname, cells['listagentlastname'] AS listagentlastname,
           cells['latitude'] AS latitude, cells['longitude'] AS longitude,
           cells['unparsedaddress'] AS unparsedaddress, cells['propertytype'] AS propertytype,
           cells['livingarea'] AS livingarea, cells['listprice'] AS listprice, cells['daysonmarket'] AS daysonmarket,
           cells['listofficename'] AS listofficename, cells['buyerofficename'] AS buyerofficename,
           cells['fireplacestotal'] AS fireplacestotal, cells['listingkeynumeric'] AS listingkeynumeric,
           cells['mlsstatus'] AS mlsstatus, cells['lotsizeacres'] AS lotsizeacres,
           cells['subdivisionname'] AS subdivisionname, cells['bathroomstotalinteger'] AS bathroomstotalinteger,
           cells['city'] AS city, cells['bedroomstotal'] AS bedroomstotal,
           cells['contractstatuschangedate'] AS contractstatuschangedate,
           cells['purchasecontractdate'] AS purchasecontractdate,
           cells['listingcontractdate'] AS listingcontractdate, cells['postalcode'] AS postalcode,
           cells['originatingsystemname'] AS originatingsystemname,
           cells['originatingsystemsubname'] AS originatingsystemsubname
    FROM requested_records WHERE feed_kind = 'sold'
)
SELECT * REPLACE (
    as_boolean(viewyn) AS viewyn, as_boolean(poolprivateyn) AS poolprivateyn,
    as_amount(originallistprice) AS originallistprice, as_integer(listingkey) AS listingkey,
    as_amount(closeprice) AS closeprice, as_amount(latitude) AS latitude, as_amount(longitude) AS longitude,
    as_amount(livingarea) AS livingarea, as_amount(listprice) AS listprice, as_amount(daysonmarket) AS daysonmarket,
    as_amount(fireplacestotal) AS fireplacestotal, as_integer(listingkeynumeric) AS listingkeynumeric,
    as_amount(lotsizeacres) AS lotsizeacres, as_amount(bathroomstotalinteger) AS bathroomstotalinteger,
    as_amount(bedroomstotal) AS bedroomstotal
)
FROM texts
