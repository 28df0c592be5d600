-- The cells whose characters, taken as bytes, are valid UTF-8 beyond ASCII.
SELECT column_name, cell AS garbled_text,
       try(decode(unhex(array_to_string([printf('%02X', unicode(c)) FOR c IN regexp_extract_all(cell, '(?s).')], ''))))
           AS repaired_text,
       cell_count
FROM (
    SELECT column_name, cell, count(*) AS cell_count FROM sold_cells
    WHERE regexp_full_match(cell, '[\x00-\xFF]*[\x80-\xFF][\x00-\xFF]*') GROUP BY ALL
)
WHERE repaired_text IS NOT NULL
