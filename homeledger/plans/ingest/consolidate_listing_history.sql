-- The records of all delivered listings files, aligned by header name.
SELECT file_id, source_month,
       cells['originallistprice'] AS originallistprice, cells['listingkey'] AS listingkey,
       cells['closedate'] AS closedate, cells['closeprice'] AS closeprice,
       cells['listagentfirstname'] AS listagentfirstname, cells['listagentlastname'] AS listagentlastname,
       cells['latitude'] AS latitude, cells['longitude'] AS longitude, cells['unparsedaddress'] AS unparsedaddress,
       cells['propertytype'] AS propertytype, cells['livingarea'] AS livingarea, cells['listprice'] AS listprice,
       cells['daysonmarket'] AS daysonmarket, cells['listofficename'] AS listofficename,
       cells['buyerofficename'] AS buyerofficename, cells['fireplacestotal'] AS fireplacestotal,
       cells['listingkeynumeric'] AS listingkeynumeric, cells['countyorparish'] AS countyorparish,
       cells['mlsstatus'] AS mlsstatus, cells['attachedgarageyn'] AS attachedgarageyn,
       cells['propertysubtype'] AS propertysubtype, cells['lotsizeacres'] AS lotsizeacres,
       cells['subdivisionname'] AS subdivisionname, cells['yearbuilt'] AS yearbuilt, cells['listingid'] AS listingid,
       cells['bathroomstotalinteger'] AS bathroomstotalinteger, cells['city'] AS city,
       cells['bedroomstotal'] AS bedroomstotal, cells['contractstatuschangedate'] AS contractstatuschangedate,
       cells['purchasecontractdate'] AS purchasecontractdate, cells['listingcontractdate'] AS listingcontractdate,
       cells['fireplaceyn'] AS fireplaceyn, cells['newconstructionyn'] AS newconstructionyn,
       cells['postalcode'] AS postalcode
FROM file_records WHERE feed_kind = 'listings'
