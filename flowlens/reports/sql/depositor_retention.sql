-- uses: all_flows
WITH deposits AS (
    SELECT *, date_trunc('week', min(day) OVER (PARTITION BY exchange, counterparty))::DATE AS cohort_week
    FROM all_flows
    WHERE direction = 'inflow'
)
SELECT exchange, cohort_week, (day - cohort_week) // 7 AS weeks_since, count(DISTINCT counterparty) AS depositors,
       sum(wei) / 1e18 AS eth_inflow, count(DISTINCT counterparty) / max(members) AS retention
FROM deposits
JOIN (SELECT exchange, cohort_week, count(DISTINCT counterparty) AS members FROM deposits GROUP BY ALL)
    USING (exchange, cohort_week)
GROUP BY ALL
