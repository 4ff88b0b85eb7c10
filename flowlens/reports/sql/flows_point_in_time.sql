-- uses: tagged_traces
SELECT day, sum(if(to_known, wei, 0)) / 1e18 AS eth_inflow, sum(if(from_known, wei, 0)) / 1e18 AS eth_outflow,
       sum(if(to_known, wei, -wei)) / 1e18 AS netflow_eth, count(*) AS flow_count
FROM (SELECT *, coalesce(block_time >= from_since, false) AS from_known,
             coalesce(block_time >= to_since, false) AS to_known
      FROM tagged_traces)
WHERE success AND from_address IS NOT NULL AND to_address IS NOT NULL AND from_known != to_known
GROUP BY day
