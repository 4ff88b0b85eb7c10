-- uses: warehouse_build
WITH cells AS (
    SELECT unnest(['eth_inflow', 'eth_outflow', 'netflow_eth', 'block_tx_count', 'block_base_fee_gwei',
                   'block_gas_used_ratio', 'daily_return']) AS metric,
           unnest([eth_inflow, eth_outflow, netflow_eth, block_tx_count, block_base_fee_gwei,
                   block_gas_used_ratio, daily_return]) AS x
    FROM warehouse_build
), binned AS (
    SELECT metric,
           CASE WHEN x IS NULL THEN NULL
                WHEN min(x) OVER whole = max(x) OVER whole THEN 11
                ELSE least(20, 1 + floor(20 * (x - min(x) OVER whole) / (max(x) OVER whole - min(x) OVER whole)))
           END AS bin
    FROM cells
    WHERE metric IN ('netflow_eth', 'block_base_fee_gwei')
    WINDOW whole AS (PARTITION BY metric)
), split AS (
    SELECT *, quantile_cont(netflow_eth, 0.2) OVER () AS threshold FROM warehouse_build
)
SELECT 'summary' AS section, metric, unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']) AS stat,
       unnest([count(x), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25), median(x), quantile_cont(x, 0.75),
               max(x)]) AS value
FROM cells
GROUP BY metric
UNION ALL
SELECT 'histogram', metric, printf('bin_%02d', number), count(*) FILTER (bin = number)
FROM (SELECT *, unnest(range(1, 21)) AS number FROM binned)
GROUP BY metric, number
UNION ALL
SELECT 'regime',
       unnest(['netflow_eth', 'block_base_fee_gwei', 'block_base_fee_gwei', 'block_tx_count', 'block_tx_count']),
       unnest(['threshold', 'outflow_mean', 'normal_mean', 'outflow_mean', 'normal_mean']),
       unnest([max(threshold),
               avg(block_base_fee_gwei) FILTER (netflow_eth <= threshold),
               avg(block_base_fee_gwei) FILTER (netflow_eth > threshold),
               avg(block_tx_count) FILTER (netflow_eth <= threshold),
               avg(block_tx_count) FILTER (netflow_eth > threshold)])
FROM split
