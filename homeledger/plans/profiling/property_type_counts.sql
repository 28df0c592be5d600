-- Sold rows per property type, largest first.
SELECT (row_number() OVER (ORDER BY count(*) DESC, kind NULLS LAST))::INT AS report_position,
       kind AS propertytype, count(*) AS row_count
FROM (SELECT as_cell(propertytype) AS kind FROM sold_history) GROUP BY kind
