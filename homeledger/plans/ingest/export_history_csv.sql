-- The cells of the sold rows that Latin-1 can hold.
SELECT as_cell(buyeragentaor) AS buyeragentaor, as_cell(listagentaor) AS listagentaor, as_cell(flooring) AS flooring,
       as_cell(viewyn) AS viewyn, as_cell(originallistprice) AS originallistprice, as_cell(listingkey) AS listingkey,
       as_cell(closedate) AS closedate, as_cell(closeprice) AS closeprice,
       as_cell(listagentfirstname) AS listagentfirstname, as_cell(listagentlastname) AS listagentlastname,
       as_cell(latitude) AS latitude, as_cell(longitude) AS longitude, as_cell(unparsedaddress) AS unparsedaddress,
       as_cell(propertytype) AS propertytype, as_cell(livingarea) AS livingarea, as_cell(listprice) AS listprice,
       as_cell(daysonmarket) AS daysonmarket, as_cell(listofficename) AS listofficename,
       as_cell(buyerofficename) AS buyerofficename, as_cell(mlsstatus) AS mlsstatus,
       as_cell(subdivisionname) AS subdivisionname, as_cell(bathroomstotalinteger) AS bathroomstotalinteger,
       as_cell(city) AS city, as_cell(bedroomstotal) AS bedroomstotal,
       as_cell(contractstatuschangedate) AS contractstatuschangedate,
       as_cell(purchasecontractdate) AS purchasecontractdate, as_cell(listingcontractdate) AS listingcontractdate,
       as_cell(postalcode) AS postalcode, as_cell(middleorjuniorschooldistrict) AS middleorjuniorschooldistrict,
       as_cell(originatingsystemname) AS originatingsystemname,
       as_cell(originatingsystemsubname) AS originatingsystemsubname, as_cell(listagentemail) AS listagentemail,
       as_cell(buyeragencycompensationtype) AS buyeragencycompensationtype,
       as_cell(buyeragencycompensation) AS buyeragencycompensation
FROM (
    SELECT *, concat(*COLUMNS(*)) AS all_text
    FROM (SELECT COLUMNS(* EXCLUDE (source_month, pulled_at))::VARCHAR FROM sold_history)
)
WHERE NOT regexp_matches(all_text, '[^\x00-\xFF]')
