-- uses: all_flows, blocks_decode
SELECT coalesce(band, 0) AS fee_band, direction, count(*) AS flow_count, sum(wei) / 1e18 AS total_eth,
       median(wei / 1e18) AS median_eth
FROM all_flows
LEFT JOIN (SELECT block_number, 1 + 5 * (rank() OVER (ORDER BY base_fee_wei) - 1) // count(*) OVER () AS band
           FROM blocks_decode) USING (block_number)
GROUP BY ALL
