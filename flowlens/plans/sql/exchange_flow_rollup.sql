-- uses: all_flows
SELECT grain, date_trunc(grain, day)::DATE AS period_start, coalesce(exchange, 'all') AS exchange,
       sum(wei_in) / 1e18 AS eth_inflow, sum(wei_out) / 1e18 AS eth_outflow,
       sum(wei_in - wei_out) / 1e18 AS netflow_eth,
       count(DISTINCT counterparty) AS counterparties
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM all_flows) f
GROUP BY grain, period_start, ROLLUP (f.exchange)
