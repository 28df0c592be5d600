-- Active listing versions with the ready sales pulled up to 180 days after them.
SELECT DISTINCT listingkey, l.pulled_at AS listing_pulled_at, s.pulled_at AS sold_pulled_at, l.asking AS asking_price,
       s.price AS closeprice, s.price / if(l.asking > 0, l.asking, NULL) AS close_to_asking
FROM listings l JOIN sold s USING (listingkey)
WHERE l.status = 'active' AND s.ready AND epoch_us(s.pulled_at) - epoch_us(l.pulled_at) BETWEEN 0 AND 180 * 86400000000
