-- uses: netflow
SELECT series_id, quantile_cont(netflow_eth, 0.2) AS threshold FROM netflow GROUP BY series_id
