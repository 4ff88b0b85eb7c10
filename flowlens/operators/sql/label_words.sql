-- Each label with the exchange words that it contains.
SELECT lower(address) AS address, label_name, added_at,
       list_filter(
           ['binance', 'bitfinex', 'bitstamp', 'bybit', 'coinbase', 'gate', 'gemini', 'htx', 'huobi', 'kraken',
            'kucoin', 'mexc', 'okx'],
           lambda word: contains(lower(label_name), word)) AS words
FROM address_labels
WHERE address IS NOT NULL
