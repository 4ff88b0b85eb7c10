-- uses: recent_flows
SELECT day, sum(wei) / 1e18 AS eth_inflow FROM recent_flows WHERE direction = 'inflow' GROUP BY day
