SELECT series_id, day, if(isfinite(price_usd), price_usd, NULL) AS price_usd FROM series_prices
