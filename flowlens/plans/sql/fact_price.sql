-- uses: price_history_daily
SELECT * EXCLUDE (symbol) FROM price_history_daily WHERE symbol = 'ETHUSDT'
