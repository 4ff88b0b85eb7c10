-- uses: tagged_traces, label_words
SELECT *, from_address NOT IN (SELECT address FROM label_words) AS from_private,
       to_address NOT IN (SELECT address FROM label_words) AS to_private
FROM tagged_traces
WHERE success AND wei > 0 AND from_address != to_address
