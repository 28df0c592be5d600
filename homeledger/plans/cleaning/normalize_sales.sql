-- Sold rows with dates, amounts, labels and full names.
SELECT listingkey, pulled_at,
       as_date(closedate) AS closedate, as_date(purchasecontractdate) AS purchasecontractdate,
       as_date(listingcontractdate) AS listingcontractdate,
       as_date(contractstatuschangedate) AS contractstatuschangedate,
       as_amount(closeprice) AS closeprice, as_amount(listprice) AS listprice,
       as_amount(originallistprice) AS originallistprice, as_amount(livingarea) AS livingarea,
       as_amount(lotsizeacres) AS lotsizeacres, as_amount(lotsizesquarefeet) AS lotsizesquarefeet,
       as_amount(lotsizearea) AS lotsizearea, as_amount(bedroomstotal) AS bedroomstotal,
       as_amount(bathroomstotalinteger) AS bathroomstotalinteger, as_amount(daysonmarket) AS daysonmarket,
       as_amount(yearbuilt) AS yearbuilt, as_amount(latitude) AS latitude, as_amount(longitude) AS longitude,
       as_label(propertysubtype) AS propertysubtype, as_label(countyorparish) AS countyorparish,
       as_label(city) AS city, as_label(postalcode) AS postalcode, as_label(mlsareamajor) AS mlsareamajor,
       as_label(listofficename) AS listofficename, as_label(buyerofficename) AS buyerofficename,
       as_label(listagentfirstname) AS listagentfirstname, as_label(listagentlastname) AS listagentlastname,
       as_label(buyeragentfirstname) AS buyeragentfirstname, as_label(buyeragentlastname) AS buyeragentlastname,
       as_label(mlsstatus) AS mlsstatus,
       listing_agent AS listagentfullname, buyer_agent AS buyeragentfullname
FROM sold
