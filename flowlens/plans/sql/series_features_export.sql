-- uses: series_features
SELECT * EXCLUDE (fee_mean_7d) FROM series_features
