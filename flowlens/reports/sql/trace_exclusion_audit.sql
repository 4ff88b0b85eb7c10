-- uses: tagged_traces
SELECT day,
       CASE WHEN NOT coalesce(success, false) THEN 'unsuccessful'
            WHEN from_address || to_address IS NULL THEN 'null_address'
            ELSE ['unrelated', 'inflow', 'outflow', 'internal']
                 [1 + (to_exchange IS NOT NULL)::INTEGER + 2 * (from_exchange IS NOT NULL)::INTEGER] END AS outcome,
       count(*) AS trace_rows, count(*) - count(value_wei) AS null_values,
       count(*) FILTER (value_wei = 0) AS zero_values, fsum(wei / 1e18) AS total_eth
FROM tagged_traces
GROUP BY ALL
