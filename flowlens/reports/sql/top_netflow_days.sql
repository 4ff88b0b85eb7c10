-- uses: join_context
WITH ranked AS (
    SELECT *, 'outflow' AS side,
           row_number() OVER (PARTITION BY series_id ORDER BY netflow_eth NULLS LAST, day) AS place
    FROM join_context
    UNION ALL
    SELECT *, 'inflow', row_number() OVER (PARTITION BY series_id ORDER BY netflow_eth DESC NULLS LAST, day)
    FROM join_context
)
SELECT series_id, side, place, day, netflow_eth, eth_inflow, eth_outflow, price_usd, daily_return, block_base_fee_gwei,
       block_tx_count, block_gas_used_ratio
FROM ranked
WHERE place <= 15
