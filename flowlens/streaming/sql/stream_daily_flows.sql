-- uses: flows_incremental_refresh
SELECT * EXCLUDE (last_batch) FROM flows_incremental_refresh
