-- uses: join_context
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY day) AS place FROM join_context
