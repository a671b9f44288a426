-- The bars that indicators read. A statement that says `uses: x as bars` first puts others in their place.
-- uses: stored_bars
SELECT * FROM stored_bars
