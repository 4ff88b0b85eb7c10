-- uses: series_cells
WITH cells AS (
    SELECT series_id, metric, x, min(x) OVER whole AS low, max(x) OVER whole AS high
    FROM series_cells
    WHERE metric IN ('netflow_eth', 'block_base_fee_gwei') AND x IS NOT NULL
    WINDOW whole AS (PARTITION BY series_id, metric)
), placed AS (
    SELECT series_id, metric, if(low = high, low - 0.5, low) AS origin, if(low = high, 1, high - low) / 20 AS width,
           if(low = high, 11, least(20, 1 + floor(20 * (x - low) / (high - low)))) AS own_bin,
           unnest(range(1, 21)) AS bin
    FROM cells
)
SELECT series_id, metric, bin, origin + (bin - 1) * width AS lower_edge, origin + bin * width AS upper_edge,
       count(*) FILTER (own_bin = bin) AS day_count
FROM placed
GROUP BY ALL
