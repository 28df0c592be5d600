-- The sold rows with a date that only the month-first format reads.
WITH turned AS (
    SELECT *, regexp_replace(COLUMNS('^(close|purchase|listing|contract).*date$'), '(\d+)/(\d+)/(\d+)', '\3-\1-\2')
                  AS "\1_text"
    FROM sold
), reread AS (
    SELECT listingkey, pulled_at, sound, ready, list_count([closed, accepted, listed, changed]) AS readable,
           as_date(close_text) AS closedate, as_date(purchase_text) AS purchasecontractdate,
           as_date(listing_text) AS listingcontractdate, as_date(contract_text) AS contractstatuschangedate
    FROM turned
)
SELECT * EXCLUDE (sound, ready, readable),
       (list_count([closedate, purchasecontractdate, listingcontractdate, contractstatuschangedate]) - readable)::INT
           AS recovered_fields,
       ready AS ready_before,
       (sound AND coalesce(purchasecontractdate, closedate) BETWEEN listingcontractdate AND closedate) IS TRUE
           AS ready_after
FROM reread WHERE recovered_fields > 0
