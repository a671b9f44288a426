-- uses: streamed_bars as bars, bar_features
SELECT * FROM bar_features
