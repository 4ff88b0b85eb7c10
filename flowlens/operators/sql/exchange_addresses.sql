-- uses: label_words
SELECT address, min(words[1]) AS exchange, len(list_distinct(flatten(list(words)))) AS exchange_count,
       count(*) AS label_rows, min(added_at) AS known_since
FROM label_words
WHERE len(words) > 0
GROUP BY address
