-- Each key's winning row; the stored one wins a tie.
WITH newest AS (FROM read_rows WHERE origin LIKE 'sold%' AND is_latest)
SELECT listingkey,
       CASE WHEN count(*) OVER listing = 1 THEN if(origin = 'sold_pulls', 'inserted', 'kept')
            ELSE if(origin = 'sold_pulls', 'updated', 'stale') END AS merge_action,
       source_month, pulled_at,
       as_cell(mlsstatus) AS mlsstatus, as_cell(closedate) AS closedate, as_cell(closeprice) AS closeprice,
       as_cell(livingarea) AS livingarea,
       max(as_cell(listagentemail)) OVER listing AS listagentemail
FROM newest
WINDOW listing AS (PARTITION BY listingkey)
QUALIFY row_number() OVER (PARTITION BY listingkey ORDER BY pulled_at DESC, origin) = 1
