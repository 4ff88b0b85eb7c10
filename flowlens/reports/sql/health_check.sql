-- uses: series_cells
SELECT series_id, metric, count(*) AS row_count, min(day) AS first_day, max(day) AS last_day, count(x) AS non_null_count
FROM series_cells
WHERE metric != 'next_day_return'
GROUP BY ALL
