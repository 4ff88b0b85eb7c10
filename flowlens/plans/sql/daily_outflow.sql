-- uses: recent_flows
SELECT day, sum(wei) / 1e18 AS eth_outflow FROM recent_flows WHERE direction = 'outflow' GROUP BY day
