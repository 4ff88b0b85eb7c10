-- uses: all_flows, exchange_labels
WITH named AS (
    SELECT address, exchange
    FROM exchange_labels
    WHERE list_contains(regexp_extract_all(lower(label_name), '\pL+'), exchange)
)
SELECT exchange, count(*) AS flow_count, count(*) FILTER (doubtful) AS doubtful_flows, sum(wei) / 1e18 AS volume_eth,
       sum(if(doubtful, wei, 0)) / 1e18 AS doubtful_eth,
       sum(if(doubtful, wei, 0)) / nullif(sum(wei), 0) AS doubtful_share
FROM (
    SELECT *, NOT EXISTS (FROM named WHERE address = wallet AND named.exchange = all_flows.exchange) AS doubtful
    FROM all_flows
)
GROUP BY exchange
