-- uses: netflow
SELECT series_id, min(day) AS start_day, max(day) AS end_day, count(*) AS streak_days,
       sum(netflow_eth) AS total_netflow_eth, first(day ORDER BY netflow_eth, day) AS worst_day,
       max(day) = last_day AS ongoing
FROM (SELECT *, day - (row_number() OVER (PARTITION BY series_id ORDER BY day))::INTEGER AS run
      FROM netflow
      WHERE netflow_eth < 0)
JOIN (SELECT series_id, max(day) AS last_day FROM series_flows GROUP BY series_id) USING (series_id)
GROUP BY series_id, run, last_day
