-- Home sales that share address, closing day and price with a smaller key.
SELECT listingkey, min(listingkey) OVER sale AS original_listingkey, closed AS closedate, price,
       count(*) OVER sale AS postings, listing_office = arg_min(listing_office, listingkey) OVER sale AS same_office
FROM home_sales WHERE address IS NOT NULL
WINDOW sale AS (PARTITION BY address, closed, price)
QUALIFY listingkey <> original_listingkey
