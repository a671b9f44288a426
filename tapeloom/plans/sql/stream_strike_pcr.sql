-- uses: refresh_strike_pcr
SELECT * FROM refresh_strike_pcr
