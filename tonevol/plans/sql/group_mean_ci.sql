-- chain: panel_chain
-- Mean next-day volatility with a normal 95% half-width per sentiment group and per regime.
, bench AS (
    SELECT date, parkinson_vol, vix, covid_trend,
           last_value(polygon_sentiment_mean IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS polygon_sentiment_mean,
           lead(parkinson_vol) OVER (ORDER BY date) AS vol_next
    FROM clean WHERE ticker = 'IDX'
)
, qs AS (SELECT quantile_cont(polygon_sentiment_mean, 0.25) AS q25, quantile_cont(polygon_sentiment_mean, 0.75) AS q75 FROM bench)
, h1 AS (
    SELECT b.date, b.polygon_sentiment_mean, b.vix, b.covid_trend, b.parkinson_vol, b.vol_next,
           CASE WHEN b.polygon_sentiment_mean <= qs.q25 THEN 'negative' WHEN b.polygon_sentiment_mean <= qs.q75 THEN 'neutral'
                ELSE 'positive' END AS sent_group, qs.q25, qs.q75
    FROM bench b, qs
    WHERE b.vol_next IS NOT NULL AND b.polygon_sentiment_mean IS NOT NULL AND b.vix IS NOT NULL
)
, reg AS (
    SELECT h1.*, (SELECT quantile_cont(vix, 0.5) FROM h1) AS vix_median,
           CASE WHEN vix > (SELECT quantile_cont(vix, 0.5) FROM h1) THEN 'stress' ELSE 'calm' END AS regime
    FROM h1
)
SELECT 'sent_group' AS grouping, sent_group AS grp, count(vol_next) AS n_obs, avg(vol_next) AS mean_vol_next,
       CASE WHEN count(vol_next) > 1 THEN 1.96 * stddev_samp(vol_next) / sqrt(count(vol_next)) END AS ci_half
FROM reg GROUP BY sent_group
UNION ALL
SELECT 'regime', regime, count(vol_next), avg(vol_next),
       CASE WHEN count(vol_next) > 1 THEN 1.96 * stddev_samp(vol_next) / sqrt(count(vol_next)) END
FROM reg GROUP BY regime
