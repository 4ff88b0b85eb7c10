-- uses: series_cells
SELECT series_id, day, metric, netflow_eth, x AS metric_value
FROM series_cells
WHERE metric IN ('block_base_fee_gwei', 'block_tx_count') AND x IS NOT NULL AND netflow_eth IS NOT NULL
