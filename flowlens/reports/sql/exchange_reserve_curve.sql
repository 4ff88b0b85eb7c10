-- uses: all_flows
WITH calendar AS (
    SELECT exchange, unnest(generate_series((SELECT min(day) FROM all_flows), (SELECT max(day) FROM all_flows),
                                            INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT exchange FROM all_flows)
), curve AS (
    SELECT exchange, day, count(wei) > 0 AS has_flows, coalesce(sum(wei_in - wei_out), 0) AS net,
           sum(coalesce(sum(wei_in - wei_out), 0)) OVER (PARTITION BY exchange ORDER BY day) AS reserve
    FROM calendar
    LEFT JOIN all_flows USING (exchange, day)
    GROUP BY exchange, day
)
SELECT exchange, day, has_flows, net / 1e18 AS netflow_eth, reserve / 1e18 AS cumulative_eth,
       (greatest(0, max(reserve) OVER (PARTITION BY exchange ORDER BY day)) - reserve) / 1e18 AS drawdown_eth
FROM curve
