-- The records of all delivered sold files, aligned by header name.
SELECT file_id, source_month,
       cells['buyeragentaor'] AS buyeragentaor, cells['listagentaor'] AS listagentaor, cells['flooring'] AS flooring,
       cells['viewyn'] AS viewyn, cells['originallistprice'] AS originallistprice, cells['listingkey'] AS listingkey,
       cells['closedate'] AS closedate, cells['closeprice'] AS closeprice,
       cells['listagentfirstname'] AS listagentfirstname, cells['listagentlastname'] AS listagentlastname,
       cells['latitude'] AS latitude, cells['longitude'] AS longitude, cells['unparsedaddress'] AS unparsedaddress,
       cells['propertytype'] AS propertytype, cells['livingarea'] AS livingarea, cells['listprice'] AS listprice,
       cells['daysonmarket'] AS daysonmarket, cells['listofficename'] AS listofficename,
       cells['buyerofficename'] AS buyerofficename, cells['mlsstatus'] AS mlsstatus,
       cells['subdivisionname'] AS subdivisionname, cells['bathroomstotalinteger'] AS bathroomstotalinteger,
       cells['city'] AS city, cells['bedroomstotal'] AS bedroomstotal,
       cells['contractstatuschangedate'] AS contractstatuschangedate,
       cells['purchasecontractdate'] AS purchasecontractdate, cells['listingcontractdate'] AS listingcontractdate,
       cells['postalcode'] AS postalcode, cells['middleorjuniorschooldistrict'] AS middleorjuniorschooldistrict,
       cells['originatingsystemname'] AS originatingsystemname,
       cells['originatingsystemsubname'] AS originatingsystemsubname, cells['listagentemail'] AS listagentemail,
       cells['buyeragencycompensationtype'] AS buyeragencycompensationtype,
       cells['buyeragencycompensation'] AS buyeragencycompensation
FROM file_records WHERE feed_kind = 'sold'
