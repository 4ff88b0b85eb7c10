-- uses: judged_responses
SELECT response_id, block_number, reason,
       block_number IN (SELECT block_number FROM judged_responses WHERE reason IS NULL) AS recovered
FROM judged_responses
WHERE reason IS NOT NULL
