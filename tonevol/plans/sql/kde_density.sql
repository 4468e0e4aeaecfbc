-- chain: panel_chain
-- Gaussian kernel density of next-day volatility per sentiment group on a 200-point grid.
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
, st AS (
    SELECT sent_group, count(vol_next) AS n, stddev_samp(vol_next) * pow(count(vol_next), -0.2) AS h,
           min(vol_next) AS mn, max(vol_next) AS mx
    FROM h1 GROUP BY sent_group HAVING count(vol_next) > 5
), grid AS (
    SELECT sent_group, n, h, mn - 3 * h AS lo, (mx + 3 * h - (mn - 3 * h)) / 199 AS step, unnest(range(0, 200)) AS point_index
    FROM st WHERE h > 0
)
SELECT g.sent_group, CAST(g.point_index AS INTEGER) AS point_index, g.lo + g.point_index * g.step AS x,
       sum(exp(-0.5 * pow((g.lo + g.point_index * g.step - h1.vol_next) / g.h, 2)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM grid g JOIN h1 USING (sent_group)
GROUP BY g.sent_group, g.point_index, g.lo, g.step, g.n, g.h
