-- uses: series_cells
SELECT series_id, metric, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM series_cells
WHERE metric NOT IN ('price_usd', 'next_day_return')
GROUP BY ALL
