-- The records of each distinct delivered file.
SELECT feed_kind, source_month,
       cells['listingkey'] AS listingkey, cells['mlsstatus'] AS mlsstatus, cells['propertytype'] AS propertytype,
       cells['listingcontractdate'] AS listingcontractdate, cells['closedate'] AS closedate,
       cells['listprice'] AS listprice, cells['closeprice'] AS closeprice, cells['latitude'] AS latitude,
       cells['unparsedaddress'] AS unparsedaddress, cells['listagentlastname'] AS listagentlastname
FROM file_records
WHERE file_id IN (SELECT min(file_id) FROM extract_files GROUP BY feed_kind, source_month, text_encoding, file_bytes)
