-- uses: all_flows
SELECT * FROM all_flows
WHERE block_time BETWEEN TIMESTAMPTZ '2025-05-01 12:00:00+00' AND TIMESTAMPTZ '2025-05-31 12:00:00+00'
