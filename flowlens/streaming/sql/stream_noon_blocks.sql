-- uses: asof_noon_block
SELECT * FROM asof_noon_block
WHERE sample_block_number IS NOT NULL
  AND (day + TIME '12:00:00') AT TIME ZONE 'UTC' <= (SELECT max(block_time) FROM block_index)
