-- The first disagreement between each closing's sold row and listing row.
SELECT listingkey,
       CASE WHEN l.status IS NULL THEN 'no_listing_row'
            WHEN s.status IS NULL THEN 'no_sold_row'
            WHEN (s.status IN ('closed', 'sold')) <> (l.status IN ('closed', 'sold')) THEN 'status_differs'
            WHEN s.price <> l.price THEN 'price_differs'
            WHEN s.closed <> l.closed THEN 'date_differs'
            WHEN s.price IS NULL OR l.price IS NULL OR s.closed IS NULL OR l.closed IS NULL THEN 'unverified'
            ELSE 'agree' END AS verdict,
       s.price AS sold_price, l.price AS listing_price, s.closed AS sold_date, l.closed AS listing_date
FROM (FROM sold WHERE is_latest) s FULL JOIN (FROM listings WHERE is_latest) l USING (listingkey)
WHERE s.status IS NOT NULL OR l.status IN ('closed', 'sold')
