-- The smallest key that each key reaches through shared addresses and footprints.
WITH RECURSIVE marks AS (
    SELECT listingkey, unnest([address, if(located, lat || '/' || lon || '/' || (area + 0), NULL)]) AS mark
    FROM read_rows WHERE is_latest AND origin LIKE '%history'
), links AS (
    SELECT DISTINCT a.listingkey AS here, b.listingkey AS there FROM marks a JOIN marks b USING (mark)
), reached AS (
    SELECT DISTINCT listingkey, listingkey AS here FROM marks
    UNION SELECT listingkey, there FROM reached JOIN links USING (here)
)
SELECT listingkey, min(here) AS property_id, count(*) AS property_listings FROM reached GROUP BY 1
