-- The legs that `expiry_ratio_units` reads, unless a statement puts others in their place.
-- uses: listed_legs
SELECT * FROM listed_legs
