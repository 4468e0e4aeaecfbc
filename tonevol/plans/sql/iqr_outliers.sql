-- chain: panel_chain
-- Fences three IQRs beyond the quartiles; strict outliers counted as a percent of all clean rows.
, q AS (
    SELECT 'volatility_21d' AS column_name, quantile_cont(volatility_21d::DOUBLE, 0.25) AS q1, quantile_cont(volatility_21d::DOUBLE, 0.75) AS q3 FROM clean
    UNION ALL SELECT 'parkinson_vol' AS column_name, quantile_cont(parkinson_vol::DOUBLE, 0.25) AS q1, quantile_cont(parkinson_vol::DOUBLE, 0.75) AS q3 FROM clean
    UNION ALL SELECT 'returns' AS column_name, quantile_cont(returns::DOUBLE, 0.25) AS q1, quantile_cont(returns::DOUBLE, 0.75) AS q3 FROM clean
    UNION ALL SELECT 'vix' AS column_name, quantile_cont(vix::DOUBLE, 0.25) AS q1, quantile_cont(vix::DOUBLE, 0.75) AS q3 FROM clean
    UNION ALL SELECT 'polygon_sentiment_mean' AS column_name, quantile_cont(polygon_sentiment_mean::DOUBLE, 0.25) AS q1, quantile_cont(polygon_sentiment_mean::DOUBLE, 0.75) AS q3 FROM clean
    UNION ALL SELECT 'fear_greed_value' AS column_name, quantile_cont(fear_greed_value::DOUBLE, 0.25) AS q1, quantile_cont(fear_greed_value::DOUBLE, 0.75) AS q3 FROM clean
), f AS (
    SELECT column_name, q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM q
), c AS (
    SELECT 'volatility_21d' AS column_name, count(*) FILTER (WHERE volatility_21d::DOUBLE < (SELECT lo FROM f WHERE column_name = 'volatility_21d') OR volatility_21d::DOUBLE > (SELECT hi FROM f WHERE column_name = 'volatility_21d')) AS n_outliers, count(*) AS n_rows FROM clean
    UNION ALL SELECT 'parkinson_vol' AS column_name, count(*) FILTER (WHERE parkinson_vol::DOUBLE < (SELECT lo FROM f WHERE column_name = 'parkinson_vol') OR parkinson_vol::DOUBLE > (SELECT hi FROM f WHERE column_name = 'parkinson_vol')) AS n_outliers, count(*) AS n_rows FROM clean
    UNION ALL SELECT 'returns' AS column_name, count(*) FILTER (WHERE returns::DOUBLE < (SELECT lo FROM f WHERE column_name = 'returns') OR returns::DOUBLE > (SELECT hi FROM f WHERE column_name = 'returns')) AS n_outliers, count(*) AS n_rows FROM clean
    UNION ALL SELECT 'vix' AS column_name, count(*) FILTER (WHERE vix::DOUBLE < (SELECT lo FROM f WHERE column_name = 'vix') OR vix::DOUBLE > (SELECT hi FROM f WHERE column_name = 'vix')) AS n_outliers, count(*) AS n_rows FROM clean
    UNION ALL SELECT 'polygon_sentiment_mean' AS column_name, count(*) FILTER (WHERE polygon_sentiment_mean::DOUBLE < (SELECT lo FROM f WHERE column_name = 'polygon_sentiment_mean') OR polygon_sentiment_mean::DOUBLE > (SELECT hi FROM f WHERE column_name = 'polygon_sentiment_mean')) AS n_outliers, count(*) AS n_rows FROM clean
    UNION ALL SELECT 'fear_greed_value' AS column_name, count(*) FILTER (WHERE fear_greed_value::DOUBLE < (SELECT lo FROM f WHERE column_name = 'fear_greed_value') OR fear_greed_value::DOUBLE > (SELECT hi FROM f WHERE column_name = 'fear_greed_value')) AS n_outliers, count(*) AS n_rows FROM clean
)
SELECT f.column_name, round(f.lo, 4) AS lower_fence, round(f.hi, 4) AS upper_fence, c.n_outliers,
       round(c.n_outliers * 100.0 / c.n_rows, 2) AS outlier_pct
FROM f JOIN c USING (column_name)
