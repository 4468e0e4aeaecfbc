-- chain: panel_chain
-- Observed, carried and NULL days of the two densified text series, and the longest carried run.
, d AS (
    SELECT 'twitter' AS series, date, twitter_sentiment_mean AS m, twitter_tweet_count AS c FROM sides
    UNION ALL SELECT 'polygon', date, polygon_sentiment_mean, polygon_article_count FROM sides
)
, f AS (SELECT *, coalesce(c, 0) = 0 AND m IS NOT NULL AS carried FROM d)
, g AS (SELECT *, sum(CASE WHEN carried THEN 0 ELSE 1 END) OVER (PARTITION BY series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM f)
, runs AS (SELECT series, max(n) AS longest FROM (SELECT series, grp, count(*) AS n FROM g WHERE carried GROUP BY series, grp) GROUP BY series)
SELECT f.series, count(*) FILTER (WHERE c > 0) AS observed_days, count(*) FILTER (WHERE carried) AS carried_days,
       count(*) FILTER (WHERE carried) / 2193.0 AS carried_share, coalesce(any_value(runs.longest), 0)::BIGINT AS longest_carried_run,
       count(*) FILTER (WHERE m IS NULL) AS null_days
FROM f LEFT JOIN runs USING (series) GROUP BY f.series
