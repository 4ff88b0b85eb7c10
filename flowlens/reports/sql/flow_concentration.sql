-- uses: all_flows
WITH holders AS (
    SELECT day, direction, sum(wei) AS amount FROM all_flows GROUP BY day, direction, counterparty HAVING sum(wei) > 0
), shares AS (
    SELECT *, amount / sum(amount) OVER side AS part, count(*) OVER side AS n,
           row_number() OVER (PARTITION BY day, direction ORDER BY amount) AS i
    FROM holders
    WINDOW side AS (PARTITION BY day, direction)
)
SELECT day, direction, count(*) AS counterparties, sum(amount) / 1e18 AS total_eth, sum(part * part) AS hhi,
       sum(part) FILTER (i > n - 10) AS top10_share, sum((2 * i - n - 1) / n * part) AS gini
FROM shares
GROUP BY ALL
