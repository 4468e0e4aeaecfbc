-- chain: panel_chain
-- Volatility and sentiment per crisis period and outside them.
SELECT coalesce(p.period_name, 'none') AS period_name, count(*) AS n_rows, count(DISTINCT c.ticker) AS n_tickers,
       avg(c.parkinson_vol) AS mean_parkinson_vol, avg(c.volatility_21d) AS mean_volatility_21d,
       avg(c.polygon_sentiment_mean) AS mean_sentiment
FROM clean c LEFT JOIN crisis_periods p ON c.date BETWEEN p.start_date AND p.end_date
GROUP BY coalesce(p.period_name, 'none')
