SELECT *, eth_inflow - eth_outflow AS netflow_eth
FROM (SELECT series_id, day, if(isfinite(eth_inflow), eth_inflow, NULL) AS eth_inflow,
             if(isfinite(eth_outflow), eth_outflow, NULL) AS eth_outflow
      FROM series_flows)
