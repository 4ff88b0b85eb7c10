-- uses: all_flows
SELECT DISTINCT ON (trace_id) * FROM all_flows
