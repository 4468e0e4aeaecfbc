-- chain: panel_chain
-- Each clean row once per named period containing it (both ends), else once with NULL.
SELECT c.ticker, c.date, p.period_name, c.parkinson_vol, c.volatility_21d, c.polygon_sentiment_mean
FROM clean c LEFT JOIN crisis_periods p ON c.date BETWEEN p.start_date AND p.end_date
