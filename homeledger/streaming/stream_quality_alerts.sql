-- Defects per day of pulling.
SELECT pull_date, count(*) AS row_count, count(*) FILTER (NOT ready) AS rejected_rows,
       count(*) FILTER (
           as_cell(closedate) IS NOT NULL AND closed IS NULL OR purchasecontractdate_parse_failed_flag
           OR listingcontractdate_parse_failed_flag OR contractstatuschangedate_parse_failed_flag
       ) AS bad_date_rows,
       count(*) FILTER (NOT located) AS unlocated_rows, rejected_rows / row_count AS rejected_pct,
       rejected_pct > 0.25 AS alert
FROM sold_flags GROUP BY 1
