-- chain: panel_chain
-- Null count and percent of panel columns with NULLs, banded at 5% and 50%.
, nulls AS (
    SELECT 1 AS column_position, 'date' AS column_name, count(*) - count(date) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 2 AS column_position, 'ticker' AS column_name, count(*) - count(ticker) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 3 AS column_position, 'open' AS column_name, count(*) - count(open) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 4 AS column_position, 'high' AS column_name, count(*) - count(high) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 5 AS column_position, 'low' AS column_name, count(*) - count(low) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 6 AS column_position, 'close' AS column_name, count(*) - count(close) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 7 AS column_position, 'volume' AS column_name, count(*) - count(volume) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 8 AS column_position, 'returns' AS column_name, count(*) - count(returns) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 9 AS column_position, 'volatility_21d' AS column_name, count(*) - count(volatility_21d) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 10 AS column_position, 'parkinson_vol' AS column_name, count(*) - count(parkinson_vol) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 11 AS column_position, 'volume_change' AS column_name, count(*) - count(volume_change) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 12 AS column_position, 'intraday_range' AS column_name, count(*) - count(intraday_range) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 13 AS column_position, 'vix' AS column_name, count(*) - count(vix) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 14 AS column_position, 'treasury_yield' AS column_name, count(*) - count(treasury_yield) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 15 AS column_position, 'covid_trend' AS column_name, count(*) - count(covid_trend) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 16 AS column_position, 'fear_greed_value' AS column_name, count(*) - count(fear_greed_value) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 17 AS column_position, 'fear_greed_label' AS column_name, count(*) - count(fear_greed_label) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 18 AS column_position, 'fear_greed_numeric' AS column_name, count(*) - count(fear_greed_numeric) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 19 AS column_position, 'twitter_sentiment_mean' AS column_name, count(*) - count(twitter_sentiment_mean) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 20 AS column_position, 'twitter_sentiment_std' AS column_name, count(*) - count(twitter_sentiment_std) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 21 AS column_position, 'twitter_positive_pct' AS column_name, count(*) - count(twitter_positive_pct) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 22 AS column_position, 'twitter_negative_pct' AS column_name, count(*) - count(twitter_negative_pct) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 23 AS column_position, 'twitter_tweet_count' AS column_name, count(*) - count(twitter_tweet_count) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 24 AS column_position, 'twitter_source' AS column_name, count(*) - count(twitter_source) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 25 AS column_position, 'polygon_sentiment_mean' AS column_name, count(*) - count(polygon_sentiment_mean) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 26 AS column_position, 'polygon_positive_pct' AS column_name, count(*) - count(polygon_positive_pct) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 27 AS column_position, 'polygon_negative_pct' AS column_name, count(*) - count(polygon_negative_pct) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 28 AS column_position, 'polygon_article_count' AS column_name, count(*) - count(polygon_article_count) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 29 AS column_position, 'news_sentiment_mean' AS column_name, count(*) - count(news_sentiment_mean) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 30 AS column_position, 'news_positive_pct' AS column_name, count(*) - count(news_positive_pct) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 31 AS column_position, 'news_negative_pct' AS column_name, count(*) - count(news_negative_pct) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 32 AS column_position, 'news_count' AS column_name, count(*) - count(news_count) AS null_count, count(*) AS n_rows FROM panel
    UNION ALL SELECT 33 AS column_position, 'missing_flags' AS column_name, count(*) - count(missing_flags) AS null_count, count(*) AS n_rows FROM panel
)
SELECT column_name, null_count, round(null_count * 100.0 / n_rows, 2) AS null_pct,
       CASE WHEN round(null_count * 100.0 / n_rows, 2) > 50 THEN 'high' WHEN round(null_count * 100.0 / n_rows, 2) > 5 THEN 'medium' ELSE 'low' END AS band
FROM nulls WHERE null_count > 0
