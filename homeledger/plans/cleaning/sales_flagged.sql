-- The 21 flags of every sold row.
SELECT listingkey, pulled_at, COLUMNS('_flag$') FROM sold_flags
