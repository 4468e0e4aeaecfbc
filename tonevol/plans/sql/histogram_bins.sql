-- chain: panel_chain
-- Equal-width 60-bin histograms with each column's mean and median.
, vals AS (
    SELECT 'volatility_21d' AS column_name, volatility_21d::DOUBLE AS value FROM clean WHERE volatility_21d IS NOT NULL
    UNION ALL SELECT 'parkinson_vol' AS column_name, parkinson_vol::DOUBLE AS value FROM clean WHERE parkinson_vol IS NOT NULL
    UNION ALL SELECT 'returns' AS column_name, returns::DOUBLE AS value FROM clean WHERE returns IS NOT NULL
    UNION ALL SELECT 'polygon_sentiment_mean' AS column_name, polygon_sentiment_mean::DOUBLE AS value FROM clean WHERE polygon_sentiment_mean IS NOT NULL
    UNION ALL SELECT 'fear_greed_value' AS column_name, fear_greed_value::DOUBLE AS value FROM clean WHERE fear_greed_value IS NOT NULL
    UNION ALL SELECT 'vix' AS column_name, vix::DOUBLE AS value FROM clean WHERE vix IS NOT NULL
), st AS (
    SELECT column_name, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM vals GROUP BY column_name
), b0 AS (
    SELECT v.column_name, v.value, st.lo, (st.hi - st.lo) / 60 AS w,
           least(greatest(CAST(floor((v.value - st.lo) / ((st.hi - st.lo) / 60)) AS INTEGER), 0), 59) AS b
    FROM vals v JOIN st USING (column_name)
), b1 AS (
    SELECT column_name, CASE WHEN value < lo + b * w THEN b - 1
                             WHEN value >= lo + (b + 1) * w AND b < 59 THEN b + 1 ELSE b END AS b
    FROM b0
), counts AS (SELECT column_name, b, count(*) AS n FROM b1 GROUP BY column_name, b)
, grid AS (SELECT st.*, (st.hi - st.lo) / 60 AS w, unnest(range(0, 60)) AS b FROM st)
SELECT g.column_name, CAST(g.b + 1 AS INTEGER) AS bin, g.lo + g.b * g.w AS bin_low, g.lo + (g.b + 1) * g.w AS bin_high,
       coalesce(c.n, 0) AS n, g.mean, g.median
FROM grid g LEFT JOIN counts c USING (column_name, b)
