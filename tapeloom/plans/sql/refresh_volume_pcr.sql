-- uses: volume_snapshots as strike_ratios, snapshot_signals
SELECT * FROM snapshot_signals
