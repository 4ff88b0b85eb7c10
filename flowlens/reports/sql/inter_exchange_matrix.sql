-- uses: tagged_traces
WITH pairs AS (
    SELECT date_trunc('month', day)::DATE AS month_start, from_exchange, to_exchange, count(*) AS transfers,
           sum(wei) AS wei
    FROM tagged_traces
    WHERE success AND from_exchange IS NOT NULL AND to_exchange IS NOT NULL
    GROUP BY ALL
)
SELECT a.* EXCLUDE (wei), a.wei / 1e18 AS total_eth, (a.wei - coalesce(b.wei, 0)) / 1e18 AS net_eth
FROM pairs a
LEFT JOIN pairs b
    ON a.month_start = b.month_start AND a.from_exchange = b.to_exchange AND a.to_exchange = b.from_exchange
