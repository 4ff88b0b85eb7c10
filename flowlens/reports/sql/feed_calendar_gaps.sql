WITH calendar AS (
    SELECT series_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM series_flows
    GROUP BY series_id
), missing AS (
    SELECT *, 'flows' AS feed FROM calendar ANTI JOIN series_flows USING (series_id, day)
    UNION ALL SELECT *, 'prices' FROM calendar ANTI JOIN series_prices USING (series_id, day)
    UNION ALL SELECT *, 'network' FROM calendar ANTI JOIN series_network USING (series_id, day)
)
SELECT series_id, feed, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY series_id, feed ORDER BY day))::INTEGER AS run FROM missing)
GROUP BY series_id, feed, run
