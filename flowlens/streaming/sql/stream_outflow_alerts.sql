-- uses: distinct_flows
SELECT exchange,
       (date_trunc('hour', block_time AT TIME ZONE 'UTC') - to_hours(back)) AT TIME ZONE 'UTC' AS period_start,
       sum(wei_in) / 1e18 AS eth_inflow, sum(wei_out) / 1e18 AS eth_outflow,
       count(*) FILTER (direction = 'outflow') AS outflow_count
FROM (SELECT *, unnest(range(6)) AS back FROM distinct_flows)
GROUP BY exchange, period_start
HAVING sum(wei_out) >= 50_000_000_000_000_000_000 AND sum(wei_out) > 2 * sum(wei_in)
