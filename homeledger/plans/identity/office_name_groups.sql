-- The most mentioned name that each office name reaches through equal or nearly equal stems.
WITH RECURSIVE spellings AS (
    SELECT office_name, count(*) AS mentions, regexp_replace(office_name, ' (inc|llc)$', '') AS stem
    FROM (
        SELECT unnest([as_folded(listofficename), as_folded(buyerofficename)]) AS office_name FROM sold WHERE is_latest
    )
    WHERE office_name IS NOT NULL GROUP BY 1
), splits AS (
    SELECT office_name, stem[:place] AS head, stem[place + unnest([1, 2]):] AS tail
    FROM (SELECT *, unnest(range(length(stem) + 1)) AS place FROM spellings WHERE length(stem) >= 8)
    UNION ALL SELECT office_name, '.', stem FROM spellings
), links AS (
    SELECT DISTINCT a.office_name AS here, b.office_name AS there FROM splits a JOIN splits b USING (head, tail)
), reached AS (
    SELECT office_name, mentions, office_name AS here FROM spellings
    UNION SELECT office_name, mentions, there FROM reached JOIN links USING (here)
)
SELECT r.office_name, r.mentions, first(here ORDER BY s.mentions DESC, here) AS canonical_name, count(*) AS group_size
FROM reached r JOIN spellings s ON s.office_name = here GROUP BY 1, 2
