-- uses: netflow
SELECT *, coalesce(z_score < -2, false) AS stressed
FROM (SELECT f.series_id, f.day, f.netflow_eth, count(b.netflow_eth) AS baseline_days,
             CASE WHEN count(b.netflow_eth) >= 10 AND count(DISTINCT b.netflow_eth) > 1
                  THEN (f.netflow_eth - avg(b.netflow_eth)) / stddev_samp(b.netflow_eth) END AS z_score
      FROM netflow f
      LEFT JOIN netflow b ON b.series_id = f.series_id AND b.day BETWEEN f.day - 30 AND f.day - 1
      GROUP BY f.series_id, f.day, f.netflow_eth)
