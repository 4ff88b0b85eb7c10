-- uses: distinct_flows
SELECT day, direction, row_number() OVER (PARTITION BY day, direction ORDER BY wei DESC, trace_id) AS place, trace_id,
       exchange, counterparty, wei / 1e18 AS amount_eth, wei / sum(wei) OVER (PARTITION BY day, direction) AS day_share
FROM distinct_flows
WHERE wei > 0
QUALIFY place <= 10
