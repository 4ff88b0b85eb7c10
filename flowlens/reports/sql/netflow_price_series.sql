-- uses: chronological
SELECT series_id, day, place, strftime(day, '%b %d') AS day_label, netflow_eth, price_usd FROM chronological
