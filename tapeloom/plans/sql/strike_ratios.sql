-- The ratios that `strike_pcr_signals` reads, unless a statement puts others in their place.
-- uses: pcr_by_strike
SELECT * FROM pcr_by_strike
