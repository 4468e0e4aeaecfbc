-- chain: panel_chain
-- Non-null share per source column over the panel, plus the two text feeds' volume.
, cov AS (
    SELECT 'news_sentiment_mean' AS column_name, count(news_sentiment_mean) * 100.0 / count(*) AS coverage_pct FROM panel
    UNION ALL SELECT 'twitter_sentiment_mean' AS column_name, count(twitter_sentiment_mean) * 100.0 / count(*) AS coverage_pct FROM panel
    UNION ALL SELECT 'polygon_sentiment_mean' AS column_name, count(polygon_sentiment_mean) * 100.0 / count(*) AS coverage_pct FROM panel
    UNION ALL SELECT 'fear_greed_value' AS column_name, count(fear_greed_value) * 100.0 / count(*) AS coverage_pct FROM panel
    UNION ALL SELECT 'vix' AS column_name, count(vix) * 100.0 / count(*) AS coverage_pct FROM panel
), vol AS (
    SELECT 'twitter_sentiment_mean' AS column_name, sum(twitter_tweet_count)::BIGINT AS total_records,
           count(*) FILTER (WHERE twitter_tweet_count > 0) AS days_covered FROM sides
    UNION ALL
    SELECT 'polygon_sentiment_mean', sum(polygon_article_count)::BIGINT, count(*) FILTER (WHERE polygon_article_count > 0) FROM sides
)
SELECT cov.column_name, cov.coverage_pct, vol.total_records, vol.days_covered, vol.total_records / 2193.0 AS records_per_day
FROM cov LEFT JOIN vol USING (column_name)
