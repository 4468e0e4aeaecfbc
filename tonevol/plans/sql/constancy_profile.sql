-- chain: panel_chain
-- Distinct values, most common value (smallest on a tie) and its share of all clean rows.
, counts AS (
    SELECT 'twitter_sentiment_mean' AS column_name, round(twitter_sentiment_mean::DOUBLE, 12) AS value, count(*) AS cnt FROM clean WHERE twitter_sentiment_mean IS NOT NULL GROUP BY round(twitter_sentiment_mean::DOUBLE, 12)
    UNION ALL SELECT 'polygon_sentiment_mean' AS column_name, round(polygon_sentiment_mean::DOUBLE, 12) AS value, count(*) AS cnt FROM clean WHERE polygon_sentiment_mean IS NOT NULL GROUP BY round(polygon_sentiment_mean::DOUBLE, 12)
    UNION ALL SELECT 'fear_greed_value' AS column_name, round(fear_greed_value::DOUBLE, 12) AS value, count(*) AS cnt FROM clean WHERE fear_greed_value IS NOT NULL GROUP BY round(fear_greed_value::DOUBLE, 12)
    UNION ALL SELECT 'covid_trend' AS column_name, round(covid_trend::DOUBLE, 12) AS value, count(*) AS cnt FROM clean WHERE covid_trend IS NOT NULL GROUP BY round(covid_trend::DOUBLE, 12)
    UNION ALL SELECT 'vix' AS column_name, round(vix::DOUBLE, 12) AS value, count(*) AS cnt FROM clean WHERE vix IS NOT NULL GROUP BY round(vix::DOUBLE, 12)
    UNION ALL SELECT 'treasury_yield' AS column_name, round(treasury_yield::DOUBLE, 12) AS value, count(*) AS cnt FROM clean WHERE treasury_yield IS NOT NULL GROUP BY round(treasury_yield::DOUBLE, 12)
), names AS (
    SELECT * FROM (VALUES ('twitter_sentiment_mean'), ('polygon_sentiment_mean'), ('fear_greed_value'), ('covid_trend'), ('vix'), ('treasury_yield')) t(column_name)
), per AS (
    SELECT column_name, count(*) AS n_distinct, arg_max(value, (cnt, -value)) AS mode_value, max(cnt) AS mode_cnt
    FROM counts GROUP BY column_name
)
SELECT names.column_name, coalesce(per.n_distinct, 0) AS n_distinct, per.mode_value,
       per.mode_cnt / (SELECT count(*) FROM clean)::DOUBLE AS mode_share
FROM names LEFT JOIN per USING (column_name)
