-- uses: series_features
SELECT series_id, day, daily_return, next_day_return FROM series_features
