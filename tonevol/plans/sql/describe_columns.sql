-- chain: panel_chain
-- Count, mean, sample deviation, extremes and exact quartiles of the key columns.
SELECT * FROM (
    SELECT 'volatility_21d' AS column_name, count(volatility_21d) AS n, avg(volatility_21d::DOUBLE) AS mean, stddev_samp(volatility_21d::DOUBLE) AS std, min(volatility_21d::DOUBLE) AS min, quantile_cont(volatility_21d::DOUBLE, 0.25) AS q1, quantile_cont(volatility_21d::DOUBLE, 0.5) AS median, quantile_cont(volatility_21d::DOUBLE, 0.75) AS q3, max(volatility_21d::DOUBLE) AS max FROM clean
    UNION ALL SELECT 'parkinson_vol' AS column_name, count(parkinson_vol) AS n, avg(parkinson_vol::DOUBLE) AS mean, stddev_samp(parkinson_vol::DOUBLE) AS std, min(parkinson_vol::DOUBLE) AS min, quantile_cont(parkinson_vol::DOUBLE, 0.25) AS q1, quantile_cont(parkinson_vol::DOUBLE, 0.5) AS median, quantile_cont(parkinson_vol::DOUBLE, 0.75) AS q3, max(parkinson_vol::DOUBLE) AS max FROM clean
    UNION ALL SELECT 'returns' AS column_name, count(returns) AS n, avg(returns::DOUBLE) AS mean, stddev_samp(returns::DOUBLE) AS std, min(returns::DOUBLE) AS min, quantile_cont(returns::DOUBLE, 0.25) AS q1, quantile_cont(returns::DOUBLE, 0.5) AS median, quantile_cont(returns::DOUBLE, 0.75) AS q3, max(returns::DOUBLE) AS max FROM clean
    UNION ALL SELECT 'vix' AS column_name, count(vix) AS n, avg(vix::DOUBLE) AS mean, stddev_samp(vix::DOUBLE) AS std, min(vix::DOUBLE) AS min, quantile_cont(vix::DOUBLE, 0.25) AS q1, quantile_cont(vix::DOUBLE, 0.5) AS median, quantile_cont(vix::DOUBLE, 0.75) AS q3, max(vix::DOUBLE) AS max FROM clean
    UNION ALL SELECT 'fear_greed_value' AS column_name, count(fear_greed_value) AS n, avg(fear_greed_value::DOUBLE) AS mean, stddev_samp(fear_greed_value::DOUBLE) AS std, min(fear_greed_value::DOUBLE) AS min, quantile_cont(fear_greed_value::DOUBLE, 0.25) AS q1, quantile_cont(fear_greed_value::DOUBLE, 0.5) AS median, quantile_cont(fear_greed_value::DOUBLE, 0.75) AS q3, max(fear_greed_value::DOUBLE) AS max FROM clean
    UNION ALL SELECT 'polygon_sentiment_mean' AS column_name, count(polygon_sentiment_mean) AS n, avg(polygon_sentiment_mean::DOUBLE) AS mean, stddev_samp(polygon_sentiment_mean::DOUBLE) AS std, min(polygon_sentiment_mean::DOUBLE) AS min, quantile_cont(polygon_sentiment_mean::DOUBLE, 0.25) AS q1, quantile_cont(polygon_sentiment_mean::DOUBLE, 0.5) AS median, quantile_cont(polygon_sentiment_mean::DOUBLE, 0.75) AS q3, max(polygon_sentiment_mean::DOUBLE) AS max FROM clean
    UNION ALL SELECT 'polygon_positive_pct' AS column_name, count(polygon_positive_pct) AS n, avg(polygon_positive_pct::DOUBLE) AS mean, stddev_samp(polygon_positive_pct::DOUBLE) AS std, min(polygon_positive_pct::DOUBLE) AS min, quantile_cont(polygon_positive_pct::DOUBLE, 0.25) AS q1, quantile_cont(polygon_positive_pct::DOUBLE, 0.5) AS median, quantile_cont(polygon_positive_pct::DOUBLE, 0.75) AS q3, max(polygon_positive_pct::DOUBLE) AS max FROM clean
    UNION ALL SELECT 'polygon_negative_pct' AS column_name, count(polygon_negative_pct) AS n, avg(polygon_negative_pct::DOUBLE) AS mean, stddev_samp(polygon_negative_pct::DOUBLE) AS std, min(polygon_negative_pct::DOUBLE) AS min, quantile_cont(polygon_negative_pct::DOUBLE, 0.25) AS q1, quantile_cont(polygon_negative_pct::DOUBLE, 0.5) AS median, quantile_cont(polygon_negative_pct::DOUBLE, 0.75) AS q3, max(polygon_negative_pct::DOUBLE) AS max FROM clean
)
