-- uses: price_history_daily, fact_price
WITH days AS (
    SELECT symbol, p.daily_return AS own, if(p.daily_return IS NULL, NULL, e.daily_return) AS eth,
           CASE WHEN p.price_usd > 0 THEN 1 - p.price_usd / max(p.price_usd) OVER (PARTITION BY symbol ORDER BY day)
           END AS fall,
           20 * (row_number() OVER (PARTITION BY symbol ORDER BY p.daily_return NULLS LAST) - 1)
               < count(p.daily_return) OVER (PARTITION BY symbol) AS in_tail
    FROM price_history_daily p
    LEFT JOIN fact_price e USING (day)
)
SELECT symbol, count(own) AS return_days, quantile_cont(own, 0.05) AS var_05, avg(own) FILTER (in_tail) AS shortfall_05,
       max(fall) AS max_drawdown,
       if(count(eth) >= 10 AND count(DISTINCT eth) > 1, covar_samp(own, eth) / var_samp(eth), NULL) AS eth_beta
FROM days
GROUP BY symbol
