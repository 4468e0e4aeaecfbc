-- chain: panel_chain
-- Seven-observation trailing mean of the benchmark's news sentiment.
SELECT date, polygon_sentiment_mean,
       avg(polygon_sentiment_mean) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sentiment_7
FROM clean WHERE ticker = 'IDX' AND polygon_sentiment_mean IS NOT NULL
