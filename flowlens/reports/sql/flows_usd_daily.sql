-- uses: flows_by_exchange_daily, fact_price
SELECT exchange, f.day, p.day AS price_day, price_usd, eth_inflow * price_usd AS usd_inflow,
       eth_outflow * price_usd AS usd_outflow, netflow_eth * price_usd AS netflow_usd
FROM flows_by_exchange_daily f
ASOF LEFT JOIN (SELECT * FROM fact_price WHERE price_usd IS NOT NULL) p ON f.day >= p.day
