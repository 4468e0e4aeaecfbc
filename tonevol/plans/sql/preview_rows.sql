-- chain: panel_chain
-- First three benchmark rows with a realised volatility.
SELECT date, close, volatility_21d, vix, fear_greed_value, news_sentiment_mean, twitter_sentiment_mean,
       polygon_sentiment_mean, missing_flags
FROM panel WHERE ticker = 'IDX' AND volatility_21d IS NOT NULL ORDER BY date LIMIT 3
