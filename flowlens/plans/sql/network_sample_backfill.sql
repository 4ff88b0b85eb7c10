-- uses: lookup_block_details
SELECT day, status, sample_block_number, lag_seconds, block_base_fee_gwei FROM lookup_block_details
