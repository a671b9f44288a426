-- uses: stored_bars, downloaded_bars
SELECT s.*, 'kept' AS outcome FROM stored_bars s ANTI JOIN downloaded_bars USING (symbol, trade_date)
UNION ALL
SELECT d.*, 'inserted' FROM downloaded_bars d ANTI JOIN stored_bars USING (symbol, trade_date)
UNION ALL
SELECT *, 'unchanged' FROM (FROM downloaded_bars INTERSECT FROM stored_bars)
UNION ALL
SELECT d.*, 'updated' FROM (FROM downloaded_bars EXCEPT FROM stored_bars) d
SEMI JOIN stored_bars USING (symbol, trade_date)
