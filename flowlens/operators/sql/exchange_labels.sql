-- uses: label_words
SELECT address, label_name, added_at, words[1] AS exchange FROM label_words WHERE len(words) > 0
