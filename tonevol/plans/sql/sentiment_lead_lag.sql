-- chain: panel_chain
-- Pearson r of benchmark news sentiment with Parkinson volatility k rows later, k = -5..5.
, s AS (
    SELECT polygon_sentiment_mean AS x, lag(parkinson_vol, 5) OVER w AS y0, lag(parkinson_vol, 4) OVER w AS y1, lag(parkinson_vol, 3) OVER w AS y2, lag(parkinson_vol, 2) OVER w AS y3, lag(parkinson_vol, 1) OVER w AS y4, parkinson_vol AS y5, lead(parkinson_vol, 1) OVER w AS y6, lead(parkinson_vol, 2) OVER w AS y7, lead(parkinson_vol, 3) OVER w AS y8, lead(parkinson_vol, 4) OVER w AS y9, lead(parkinson_vol, 5) OVER w AS y10
    FROM clean WHERE ticker = 'IDX' WINDOW w AS (ORDER BY date)
)
SELECT * FROM (
    SELECT CAST(-5 AS INTEGER) AS lag, regr_count(y0, x) AS n_pairs, CASE WHEN regr_sxx(y0, x) > 0 AND regr_syy(y0, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y0, x) / sqrt(regr_sxx(y0, x) * regr_syy(y0, x)))) END AS r FROM s
    UNION ALL SELECT CAST(-4 AS INTEGER) AS lag, regr_count(y1, x) AS n_pairs, CASE WHEN regr_sxx(y1, x) > 0 AND regr_syy(y1, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y1, x) / sqrt(regr_sxx(y1, x) * regr_syy(y1, x)))) END AS r FROM s
    UNION ALL SELECT CAST(-3 AS INTEGER) AS lag, regr_count(y2, x) AS n_pairs, CASE WHEN regr_sxx(y2, x) > 0 AND regr_syy(y2, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y2, x) / sqrt(regr_sxx(y2, x) * regr_syy(y2, x)))) END AS r FROM s
    UNION ALL SELECT CAST(-2 AS INTEGER) AS lag, regr_count(y3, x) AS n_pairs, CASE WHEN regr_sxx(y3, x) > 0 AND regr_syy(y3, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y3, x) / sqrt(regr_sxx(y3, x) * regr_syy(y3, x)))) END AS r FROM s
    UNION ALL SELECT CAST(-1 AS INTEGER) AS lag, regr_count(y4, x) AS n_pairs, CASE WHEN regr_sxx(y4, x) > 0 AND regr_syy(y4, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y4, x) / sqrt(regr_sxx(y4, x) * regr_syy(y4, x)))) END AS r FROM s
    UNION ALL SELECT CAST(0 AS INTEGER) AS lag, regr_count(y5, x) AS n_pairs, CASE WHEN regr_sxx(y5, x) > 0 AND regr_syy(y5, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y5, x) / sqrt(regr_sxx(y5, x) * regr_syy(y5, x)))) END AS r FROM s
    UNION ALL SELECT CAST(1 AS INTEGER) AS lag, regr_count(y6, x) AS n_pairs, CASE WHEN regr_sxx(y6, x) > 0 AND regr_syy(y6, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y6, x) / sqrt(regr_sxx(y6, x) * regr_syy(y6, x)))) END AS r FROM s
    UNION ALL SELECT CAST(2 AS INTEGER) AS lag, regr_count(y7, x) AS n_pairs, CASE WHEN regr_sxx(y7, x) > 0 AND regr_syy(y7, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y7, x) / sqrt(regr_sxx(y7, x) * regr_syy(y7, x)))) END AS r FROM s
    UNION ALL SELECT CAST(3 AS INTEGER) AS lag, regr_count(y8, x) AS n_pairs, CASE WHEN regr_sxx(y8, x) > 0 AND regr_syy(y8, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y8, x) / sqrt(regr_sxx(y8, x) * regr_syy(y8, x)))) END AS r FROM s
    UNION ALL SELECT CAST(4 AS INTEGER) AS lag, regr_count(y9, x) AS n_pairs, CASE WHEN regr_sxx(y9, x) > 0 AND regr_syy(y9, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y9, x) / sqrt(regr_sxx(y9, x) * regr_syy(y9, x)))) END AS r FROM s
    UNION ALL SELECT CAST(5 AS INTEGER) AS lag, regr_count(y10, x) AS n_pairs, CASE WHEN regr_sxx(y10, x) > 0 AND regr_syy(y10, x) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(y10, x) / sqrt(regr_sxx(y10, x) * regr_syy(y10, x)))) END AS r FROM s
)
