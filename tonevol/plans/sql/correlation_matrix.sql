-- chain: panel_chain
-- Pairwise Pearson r over rows where both are non-null, lower triangle.
SELECT * FROM (
    SELECT 'parkinson_vol' AS col_a, 'volatility_21d' AS col_b, regr_count(parkinson_vol::DOUBLE, volatility_21d::DOUBLE) AS n_pairs, CASE WHEN regr_count(parkinson_vol::DOUBLE, volatility_21d::DOUBLE) >= 2 AND regr_sxx(parkinson_vol::DOUBLE, volatility_21d::DOUBLE) > 0 AND regr_syy(parkinson_vol::DOUBLE, volatility_21d::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(parkinson_vol::DOUBLE, volatility_21d::DOUBLE) / sqrt(regr_sxx(parkinson_vol::DOUBLE, volatility_21d::DOUBLE) * regr_syy(parkinson_vol::DOUBLE, volatility_21d::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'returns' AS col_a, 'volatility_21d' AS col_b, regr_count(returns::DOUBLE, volatility_21d::DOUBLE) AS n_pairs, CASE WHEN regr_count(returns::DOUBLE, volatility_21d::DOUBLE) >= 2 AND regr_sxx(returns::DOUBLE, volatility_21d::DOUBLE) > 0 AND regr_syy(returns::DOUBLE, volatility_21d::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(returns::DOUBLE, volatility_21d::DOUBLE) / sqrt(regr_sxx(returns::DOUBLE, volatility_21d::DOUBLE) * regr_syy(returns::DOUBLE, volatility_21d::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'returns' AS col_a, 'parkinson_vol' AS col_b, regr_count(returns::DOUBLE, parkinson_vol::DOUBLE) AS n_pairs, CASE WHEN regr_count(returns::DOUBLE, parkinson_vol::DOUBLE) >= 2 AND regr_sxx(returns::DOUBLE, parkinson_vol::DOUBLE) > 0 AND regr_syy(returns::DOUBLE, parkinson_vol::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(returns::DOUBLE, parkinson_vol::DOUBLE) / sqrt(regr_sxx(returns::DOUBLE, parkinson_vol::DOUBLE) * regr_syy(returns::DOUBLE, parkinson_vol::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'intraday_range' AS col_a, 'volatility_21d' AS col_b, regr_count(intraday_range::DOUBLE, volatility_21d::DOUBLE) AS n_pairs, CASE WHEN regr_count(intraday_range::DOUBLE, volatility_21d::DOUBLE) >= 2 AND regr_sxx(intraday_range::DOUBLE, volatility_21d::DOUBLE) > 0 AND regr_syy(intraday_range::DOUBLE, volatility_21d::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intraday_range::DOUBLE, volatility_21d::DOUBLE) / sqrt(regr_sxx(intraday_range::DOUBLE, volatility_21d::DOUBLE) * regr_syy(intraday_range::DOUBLE, volatility_21d::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'intraday_range' AS col_a, 'parkinson_vol' AS col_b, regr_count(intraday_range::DOUBLE, parkinson_vol::DOUBLE) AS n_pairs, CASE WHEN regr_count(intraday_range::DOUBLE, parkinson_vol::DOUBLE) >= 2 AND regr_sxx(intraday_range::DOUBLE, parkinson_vol::DOUBLE) > 0 AND regr_syy(intraday_range::DOUBLE, parkinson_vol::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intraday_range::DOUBLE, parkinson_vol::DOUBLE) / sqrt(regr_sxx(intraday_range::DOUBLE, parkinson_vol::DOUBLE) * regr_syy(intraday_range::DOUBLE, parkinson_vol::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'intraday_range' AS col_a, 'returns' AS col_b, regr_count(intraday_range::DOUBLE, returns::DOUBLE) AS n_pairs, CASE WHEN regr_count(intraday_range::DOUBLE, returns::DOUBLE) >= 2 AND regr_sxx(intraday_range::DOUBLE, returns::DOUBLE) > 0 AND regr_syy(intraday_range::DOUBLE, returns::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(intraday_range::DOUBLE, returns::DOUBLE) / sqrt(regr_sxx(intraday_range::DOUBLE, returns::DOUBLE) * regr_syy(intraday_range::DOUBLE, returns::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'vix' AS col_a, 'volatility_21d' AS col_b, regr_count(vix::DOUBLE, volatility_21d::DOUBLE) AS n_pairs, CASE WHEN regr_count(vix::DOUBLE, volatility_21d::DOUBLE) >= 2 AND regr_sxx(vix::DOUBLE, volatility_21d::DOUBLE) > 0 AND regr_syy(vix::DOUBLE, volatility_21d::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(vix::DOUBLE, volatility_21d::DOUBLE) / sqrt(regr_sxx(vix::DOUBLE, volatility_21d::DOUBLE) * regr_syy(vix::DOUBLE, volatility_21d::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'vix' AS col_a, 'parkinson_vol' AS col_b, regr_count(vix::DOUBLE, parkinson_vol::DOUBLE) AS n_pairs, CASE WHEN regr_count(vix::DOUBLE, parkinson_vol::DOUBLE) >= 2 AND regr_sxx(vix::DOUBLE, parkinson_vol::DOUBLE) > 0 AND regr_syy(vix::DOUBLE, parkinson_vol::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(vix::DOUBLE, parkinson_vol::DOUBLE) / sqrt(regr_sxx(vix::DOUBLE, parkinson_vol::DOUBLE) * regr_syy(vix::DOUBLE, parkinson_vol::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'vix' AS col_a, 'returns' AS col_b, regr_count(vix::DOUBLE, returns::DOUBLE) AS n_pairs, CASE WHEN regr_count(vix::DOUBLE, returns::DOUBLE) >= 2 AND regr_sxx(vix::DOUBLE, returns::DOUBLE) > 0 AND regr_syy(vix::DOUBLE, returns::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(vix::DOUBLE, returns::DOUBLE) / sqrt(regr_sxx(vix::DOUBLE, returns::DOUBLE) * regr_syy(vix::DOUBLE, returns::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'vix' AS col_a, 'intraday_range' AS col_b, regr_count(vix::DOUBLE, intraday_range::DOUBLE) AS n_pairs, CASE WHEN regr_count(vix::DOUBLE, intraday_range::DOUBLE) >= 2 AND regr_sxx(vix::DOUBLE, intraday_range::DOUBLE) > 0 AND regr_syy(vix::DOUBLE, intraday_range::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(vix::DOUBLE, intraday_range::DOUBLE) / sqrt(regr_sxx(vix::DOUBLE, intraday_range::DOUBLE) * regr_syy(vix::DOUBLE, intraday_range::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'treasury_yield' AS col_a, 'volatility_21d' AS col_b, regr_count(treasury_yield::DOUBLE, volatility_21d::DOUBLE) AS n_pairs, CASE WHEN regr_count(treasury_yield::DOUBLE, volatility_21d::DOUBLE) >= 2 AND regr_sxx(treasury_yield::DOUBLE, volatility_21d::DOUBLE) > 0 AND regr_syy(treasury_yield::DOUBLE, volatility_21d::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(treasury_yield::DOUBLE, volatility_21d::DOUBLE) / sqrt(regr_sxx(treasury_yield::DOUBLE, volatility_21d::DOUBLE) * regr_syy(treasury_yield::DOUBLE, volatility_21d::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'treasury_yield' AS col_a, 'parkinson_vol' AS col_b, regr_count(treasury_yield::DOUBLE, parkinson_vol::DOUBLE) AS n_pairs, CASE WHEN regr_count(treasury_yield::DOUBLE, parkinson_vol::DOUBLE) >= 2 AND regr_sxx(treasury_yield::DOUBLE, parkinson_vol::DOUBLE) > 0 AND regr_syy(treasury_yield::DOUBLE, parkinson_vol::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(treasury_yield::DOUBLE, parkinson_vol::DOUBLE) / sqrt(regr_sxx(treasury_yield::DOUBLE, parkinson_vol::DOUBLE) * regr_syy(treasury_yield::DOUBLE, parkinson_vol::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'treasury_yield' AS col_a, 'returns' AS col_b, regr_count(treasury_yield::DOUBLE, returns::DOUBLE) AS n_pairs, CASE WHEN regr_count(treasury_yield::DOUBLE, returns::DOUBLE) >= 2 AND regr_sxx(treasury_yield::DOUBLE, returns::DOUBLE) > 0 AND regr_syy(treasury_yield::DOUBLE, returns::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(treasury_yield::DOUBLE, returns::DOUBLE) / sqrt(regr_sxx(treasury_yield::DOUBLE, returns::DOUBLE) * regr_syy(treasury_yield::DOUBLE, returns::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'treasury_yield' AS col_a, 'intraday_range' AS col_b, regr_count(treasury_yield::DOUBLE, intraday_range::DOUBLE) AS n_pairs, CASE WHEN regr_count(treasury_yield::DOUBLE, intraday_range::DOUBLE) >= 2 AND regr_sxx(treasury_yield::DOUBLE, intraday_range::DOUBLE) > 0 AND regr_syy(treasury_yield::DOUBLE, intraday_range::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(treasury_yield::DOUBLE, intraday_range::DOUBLE) / sqrt(regr_sxx(treasury_yield::DOUBLE, intraday_range::DOUBLE) * regr_syy(treasury_yield::DOUBLE, intraday_range::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'treasury_yield' AS col_a, 'vix' AS col_b, regr_count(treasury_yield::DOUBLE, vix::DOUBLE) AS n_pairs, CASE WHEN regr_count(treasury_yield::DOUBLE, vix::DOUBLE) >= 2 AND regr_sxx(treasury_yield::DOUBLE, vix::DOUBLE) > 0 AND regr_syy(treasury_yield::DOUBLE, vix::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(treasury_yield::DOUBLE, vix::DOUBLE) / sqrt(regr_sxx(treasury_yield::DOUBLE, vix::DOUBLE) * regr_syy(treasury_yield::DOUBLE, vix::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'covid_trend' AS col_a, 'volatility_21d' AS col_b, regr_count(covid_trend::DOUBLE, volatility_21d::DOUBLE) AS n_pairs, CASE WHEN regr_count(covid_trend::DOUBLE, volatility_21d::DOUBLE) >= 2 AND regr_sxx(covid_trend::DOUBLE, volatility_21d::DOUBLE) > 0 AND regr_syy(covid_trend::DOUBLE, volatility_21d::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(covid_trend::DOUBLE, volatility_21d::DOUBLE) / sqrt(regr_sxx(covid_trend::DOUBLE, volatility_21d::DOUBLE) * regr_syy(covid_trend::DOUBLE, volatility_21d::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'covid_trend' AS col_a, 'parkinson_vol' AS col_b, regr_count(covid_trend::DOUBLE, parkinson_vol::DOUBLE) AS n_pairs, CASE WHEN regr_count(covid_trend::DOUBLE, parkinson_vol::DOUBLE) >= 2 AND regr_sxx(covid_trend::DOUBLE, parkinson_vol::DOUBLE) > 0 AND regr_syy(covid_trend::DOUBLE, parkinson_vol::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(covid_trend::DOUBLE, parkinson_vol::DOUBLE) / sqrt(regr_sxx(covid_trend::DOUBLE, parkinson_vol::DOUBLE) * regr_syy(covid_trend::DOUBLE, parkinson_vol::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'covid_trend' AS col_a, 'returns' AS col_b, regr_count(covid_trend::DOUBLE, returns::DOUBLE) AS n_pairs, CASE WHEN regr_count(covid_trend::DOUBLE, returns::DOUBLE) >= 2 AND regr_sxx(covid_trend::DOUBLE, returns::DOUBLE) > 0 AND regr_syy(covid_trend::DOUBLE, returns::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(covid_trend::DOUBLE, returns::DOUBLE) / sqrt(regr_sxx(covid_trend::DOUBLE, returns::DOUBLE) * regr_syy(covid_trend::DOUBLE, returns::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'covid_trend' AS col_a, 'intraday_range' AS col_b, regr_count(covid_trend::DOUBLE, intraday_range::DOUBLE) AS n_pairs, CASE WHEN regr_count(covid_trend::DOUBLE, intraday_range::DOUBLE) >= 2 AND regr_sxx(covid_trend::DOUBLE, intraday_range::DOUBLE) > 0 AND regr_syy(covid_trend::DOUBLE, intraday_range::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(covid_trend::DOUBLE, intraday_range::DOUBLE) / sqrt(regr_sxx(covid_trend::DOUBLE, intraday_range::DOUBLE) * regr_syy(covid_trend::DOUBLE, intraday_range::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'covid_trend' AS col_a, 'vix' AS col_b, regr_count(covid_trend::DOUBLE, vix::DOUBLE) AS n_pairs, CASE WHEN regr_count(covid_trend::DOUBLE, vix::DOUBLE) >= 2 AND regr_sxx(covid_trend::DOUBLE, vix::DOUBLE) > 0 AND regr_syy(covid_trend::DOUBLE, vix::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(covid_trend::DOUBLE, vix::DOUBLE) / sqrt(regr_sxx(covid_trend::DOUBLE, vix::DOUBLE) * regr_syy(covid_trend::DOUBLE, vix::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'covid_trend' AS col_a, 'treasury_yield' AS col_b, regr_count(covid_trend::DOUBLE, treasury_yield::DOUBLE) AS n_pairs, CASE WHEN regr_count(covid_trend::DOUBLE, treasury_yield::DOUBLE) >= 2 AND regr_sxx(covid_trend::DOUBLE, treasury_yield::DOUBLE) > 0 AND regr_syy(covid_trend::DOUBLE, treasury_yield::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(covid_trend::DOUBLE, treasury_yield::DOUBLE) / sqrt(regr_sxx(covid_trend::DOUBLE, treasury_yield::DOUBLE) * regr_syy(covid_trend::DOUBLE, treasury_yield::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_value' AS col_a, 'volatility_21d' AS col_b, regr_count(fear_greed_value::DOUBLE, volatility_21d::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_value::DOUBLE, volatility_21d::DOUBLE) >= 2 AND regr_sxx(fear_greed_value::DOUBLE, volatility_21d::DOUBLE) > 0 AND regr_syy(fear_greed_value::DOUBLE, volatility_21d::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_value::DOUBLE, volatility_21d::DOUBLE) / sqrt(regr_sxx(fear_greed_value::DOUBLE, volatility_21d::DOUBLE) * regr_syy(fear_greed_value::DOUBLE, volatility_21d::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_value' AS col_a, 'parkinson_vol' AS col_b, regr_count(fear_greed_value::DOUBLE, parkinson_vol::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_value::DOUBLE, parkinson_vol::DOUBLE) >= 2 AND regr_sxx(fear_greed_value::DOUBLE, parkinson_vol::DOUBLE) > 0 AND regr_syy(fear_greed_value::DOUBLE, parkinson_vol::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_value::DOUBLE, parkinson_vol::DOUBLE) / sqrt(regr_sxx(fear_greed_value::DOUBLE, parkinson_vol::DOUBLE) * regr_syy(fear_greed_value::DOUBLE, parkinson_vol::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_value' AS col_a, 'returns' AS col_b, regr_count(fear_greed_value::DOUBLE, returns::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_value::DOUBLE, returns::DOUBLE) >= 2 AND regr_sxx(fear_greed_value::DOUBLE, returns::DOUBLE) > 0 AND regr_syy(fear_greed_value::DOUBLE, returns::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_value::DOUBLE, returns::DOUBLE) / sqrt(regr_sxx(fear_greed_value::DOUBLE, returns::DOUBLE) * regr_syy(fear_greed_value::DOUBLE, returns::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_value' AS col_a, 'intraday_range' AS col_b, regr_count(fear_greed_value::DOUBLE, intraday_range::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_value::DOUBLE, intraday_range::DOUBLE) >= 2 AND regr_sxx(fear_greed_value::DOUBLE, intraday_range::DOUBLE) > 0 AND regr_syy(fear_greed_value::DOUBLE, intraday_range::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_value::DOUBLE, intraday_range::DOUBLE) / sqrt(regr_sxx(fear_greed_value::DOUBLE, intraday_range::DOUBLE) * regr_syy(fear_greed_value::DOUBLE, intraday_range::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_value' AS col_a, 'vix' AS col_b, regr_count(fear_greed_value::DOUBLE, vix::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_value::DOUBLE, vix::DOUBLE) >= 2 AND regr_sxx(fear_greed_value::DOUBLE, vix::DOUBLE) > 0 AND regr_syy(fear_greed_value::DOUBLE, vix::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_value::DOUBLE, vix::DOUBLE) / sqrt(regr_sxx(fear_greed_value::DOUBLE, vix::DOUBLE) * regr_syy(fear_greed_value::DOUBLE, vix::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_value' AS col_a, 'treasury_yield' AS col_b, regr_count(fear_greed_value::DOUBLE, treasury_yield::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_value::DOUBLE, treasury_yield::DOUBLE) >= 2 AND regr_sxx(fear_greed_value::DOUBLE, treasury_yield::DOUBLE) > 0 AND regr_syy(fear_greed_value::DOUBLE, treasury_yield::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_value::DOUBLE, treasury_yield::DOUBLE) / sqrt(regr_sxx(fear_greed_value::DOUBLE, treasury_yield::DOUBLE) * regr_syy(fear_greed_value::DOUBLE, treasury_yield::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_value' AS col_a, 'covid_trend' AS col_b, regr_count(fear_greed_value::DOUBLE, covid_trend::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_value::DOUBLE, covid_trend::DOUBLE) >= 2 AND regr_sxx(fear_greed_value::DOUBLE, covid_trend::DOUBLE) > 0 AND regr_syy(fear_greed_value::DOUBLE, covid_trend::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_value::DOUBLE, covid_trend::DOUBLE) / sqrt(regr_sxx(fear_greed_value::DOUBLE, covid_trend::DOUBLE) * regr_syy(fear_greed_value::DOUBLE, covid_trend::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_numeric' AS col_a, 'volatility_21d' AS col_b, regr_count(fear_greed_numeric::DOUBLE, volatility_21d::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_numeric::DOUBLE, volatility_21d::DOUBLE) >= 2 AND regr_sxx(fear_greed_numeric::DOUBLE, volatility_21d::DOUBLE) > 0 AND regr_syy(fear_greed_numeric::DOUBLE, volatility_21d::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_numeric::DOUBLE, volatility_21d::DOUBLE) / sqrt(regr_sxx(fear_greed_numeric::DOUBLE, volatility_21d::DOUBLE) * regr_syy(fear_greed_numeric::DOUBLE, volatility_21d::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_numeric' AS col_a, 'parkinson_vol' AS col_b, regr_count(fear_greed_numeric::DOUBLE, parkinson_vol::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_numeric::DOUBLE, parkinson_vol::DOUBLE) >= 2 AND regr_sxx(fear_greed_numeric::DOUBLE, parkinson_vol::DOUBLE) > 0 AND regr_syy(fear_greed_numeric::DOUBLE, parkinson_vol::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_numeric::DOUBLE, parkinson_vol::DOUBLE) / sqrt(regr_sxx(fear_greed_numeric::DOUBLE, parkinson_vol::DOUBLE) * regr_syy(fear_greed_numeric::DOUBLE, parkinson_vol::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_numeric' AS col_a, 'returns' AS col_b, regr_count(fear_greed_numeric::DOUBLE, returns::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_numeric::DOUBLE, returns::DOUBLE) >= 2 AND regr_sxx(fear_greed_numeric::DOUBLE, returns::DOUBLE) > 0 AND regr_syy(fear_greed_numeric::DOUBLE, returns::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_numeric::DOUBLE, returns::DOUBLE) / sqrt(regr_sxx(fear_greed_numeric::DOUBLE, returns::DOUBLE) * regr_syy(fear_greed_numeric::DOUBLE, returns::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_numeric' AS col_a, 'intraday_range' AS col_b, regr_count(fear_greed_numeric::DOUBLE, intraday_range::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_numeric::DOUBLE, intraday_range::DOUBLE) >= 2 AND regr_sxx(fear_greed_numeric::DOUBLE, intraday_range::DOUBLE) > 0 AND regr_syy(fear_greed_numeric::DOUBLE, intraday_range::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_numeric::DOUBLE, intraday_range::DOUBLE) / sqrt(regr_sxx(fear_greed_numeric::DOUBLE, intraday_range::DOUBLE) * regr_syy(fear_greed_numeric::DOUBLE, intraday_range::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_numeric' AS col_a, 'vix' AS col_b, regr_count(fear_greed_numeric::DOUBLE, vix::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_numeric::DOUBLE, vix::DOUBLE) >= 2 AND regr_sxx(fear_greed_numeric::DOUBLE, vix::DOUBLE) > 0 AND regr_syy(fear_greed_numeric::DOUBLE, vix::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_numeric::DOUBLE, vix::DOUBLE) / sqrt(regr_sxx(fear_greed_numeric::DOUBLE, vix::DOUBLE) * regr_syy(fear_greed_numeric::DOUBLE, vix::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_numeric' AS col_a, 'treasury_yield' AS col_b, regr_count(fear_greed_numeric::DOUBLE, treasury_yield::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_numeric::DOUBLE, treasury_yield::DOUBLE) >= 2 AND regr_sxx(fear_greed_numeric::DOUBLE, treasury_yield::DOUBLE) > 0 AND regr_syy(fear_greed_numeric::DOUBLE, treasury_yield::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_numeric::DOUBLE, treasury_yield::DOUBLE) / sqrt(regr_sxx(fear_greed_numeric::DOUBLE, treasury_yield::DOUBLE) * regr_syy(fear_greed_numeric::DOUBLE, treasury_yield::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_numeric' AS col_a, 'covid_trend' AS col_b, regr_count(fear_greed_numeric::DOUBLE, covid_trend::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_numeric::DOUBLE, covid_trend::DOUBLE) >= 2 AND regr_sxx(fear_greed_numeric::DOUBLE, covid_trend::DOUBLE) > 0 AND regr_syy(fear_greed_numeric::DOUBLE, covid_trend::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_numeric::DOUBLE, covid_trend::DOUBLE) / sqrt(regr_sxx(fear_greed_numeric::DOUBLE, covid_trend::DOUBLE) * regr_syy(fear_greed_numeric::DOUBLE, covid_trend::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'fear_greed_numeric' AS col_a, 'fear_greed_value' AS col_b, regr_count(fear_greed_numeric::DOUBLE, fear_greed_value::DOUBLE) AS n_pairs, CASE WHEN regr_count(fear_greed_numeric::DOUBLE, fear_greed_value::DOUBLE) >= 2 AND regr_sxx(fear_greed_numeric::DOUBLE, fear_greed_value::DOUBLE) > 0 AND regr_syy(fear_greed_numeric::DOUBLE, fear_greed_value::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(fear_greed_numeric::DOUBLE, fear_greed_value::DOUBLE) / sqrt(regr_sxx(fear_greed_numeric::DOUBLE, fear_greed_value::DOUBLE) * regr_syy(fear_greed_numeric::DOUBLE, fear_greed_value::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_sentiment_mean' AS col_a, 'volatility_21d' AS col_b, regr_count(polygon_sentiment_mean::DOUBLE, volatility_21d::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_sentiment_mean::DOUBLE, volatility_21d::DOUBLE) >= 2 AND regr_sxx(polygon_sentiment_mean::DOUBLE, volatility_21d::DOUBLE) > 0 AND regr_syy(polygon_sentiment_mean::DOUBLE, volatility_21d::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_sentiment_mean::DOUBLE, volatility_21d::DOUBLE) / sqrt(regr_sxx(polygon_sentiment_mean::DOUBLE, volatility_21d::DOUBLE) * regr_syy(polygon_sentiment_mean::DOUBLE, volatility_21d::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_sentiment_mean' AS col_a, 'parkinson_vol' AS col_b, regr_count(polygon_sentiment_mean::DOUBLE, parkinson_vol::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_sentiment_mean::DOUBLE, parkinson_vol::DOUBLE) >= 2 AND regr_sxx(polygon_sentiment_mean::DOUBLE, parkinson_vol::DOUBLE) > 0 AND regr_syy(polygon_sentiment_mean::DOUBLE, parkinson_vol::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_sentiment_mean::DOUBLE, parkinson_vol::DOUBLE) / sqrt(regr_sxx(polygon_sentiment_mean::DOUBLE, parkinson_vol::DOUBLE) * regr_syy(polygon_sentiment_mean::DOUBLE, parkinson_vol::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_sentiment_mean' AS col_a, 'returns' AS col_b, regr_count(polygon_sentiment_mean::DOUBLE, returns::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_sentiment_mean::DOUBLE, returns::DOUBLE) >= 2 AND regr_sxx(polygon_sentiment_mean::DOUBLE, returns::DOUBLE) > 0 AND regr_syy(polygon_sentiment_mean::DOUBLE, returns::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_sentiment_mean::DOUBLE, returns::DOUBLE) / sqrt(regr_sxx(polygon_sentiment_mean::DOUBLE, returns::DOUBLE) * regr_syy(polygon_sentiment_mean::DOUBLE, returns::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_sentiment_mean' AS col_a, 'intraday_range' AS col_b, regr_count(polygon_sentiment_mean::DOUBLE, intraday_range::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_sentiment_mean::DOUBLE, intraday_range::DOUBLE) >= 2 AND regr_sxx(polygon_sentiment_mean::DOUBLE, intraday_range::DOUBLE) > 0 AND regr_syy(polygon_sentiment_mean::DOUBLE, intraday_range::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_sentiment_mean::DOUBLE, intraday_range::DOUBLE) / sqrt(regr_sxx(polygon_sentiment_mean::DOUBLE, intraday_range::DOUBLE) * regr_syy(polygon_sentiment_mean::DOUBLE, intraday_range::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_sentiment_mean' AS col_a, 'vix' AS col_b, regr_count(polygon_sentiment_mean::DOUBLE, vix::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_sentiment_mean::DOUBLE, vix::DOUBLE) >= 2 AND regr_sxx(polygon_sentiment_mean::DOUBLE, vix::DOUBLE) > 0 AND regr_syy(polygon_sentiment_mean::DOUBLE, vix::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_sentiment_mean::DOUBLE, vix::DOUBLE) / sqrt(regr_sxx(polygon_sentiment_mean::DOUBLE, vix::DOUBLE) * regr_syy(polygon_sentiment_mean::DOUBLE, vix::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_sentiment_mean' AS col_a, 'treasury_yield' AS col_b, regr_count(polygon_sentiment_mean::DOUBLE, treasury_yield::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_sentiment_mean::DOUBLE, treasury_yield::DOUBLE) >= 2 AND regr_sxx(polygon_sentiment_mean::DOUBLE, treasury_yield::DOUBLE) > 0 AND regr_syy(polygon_sentiment_mean::DOUBLE, treasury_yield::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_sentiment_mean::DOUBLE, treasury_yield::DOUBLE) / sqrt(regr_sxx(polygon_sentiment_mean::DOUBLE, treasury_yield::DOUBLE) * regr_syy(polygon_sentiment_mean::DOUBLE, treasury_yield::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_sentiment_mean' AS col_a, 'covid_trend' AS col_b, regr_count(polygon_sentiment_mean::DOUBLE, covid_trend::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_sentiment_mean::DOUBLE, covid_trend::DOUBLE) >= 2 AND regr_sxx(polygon_sentiment_mean::DOUBLE, covid_trend::DOUBLE) > 0 AND regr_syy(polygon_sentiment_mean::DOUBLE, covid_trend::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_sentiment_mean::DOUBLE, covid_trend::DOUBLE) / sqrt(regr_sxx(polygon_sentiment_mean::DOUBLE, covid_trend::DOUBLE) * regr_syy(polygon_sentiment_mean::DOUBLE, covid_trend::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_sentiment_mean' AS col_a, 'fear_greed_value' AS col_b, regr_count(polygon_sentiment_mean::DOUBLE, fear_greed_value::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_sentiment_mean::DOUBLE, fear_greed_value::DOUBLE) >= 2 AND regr_sxx(polygon_sentiment_mean::DOUBLE, fear_greed_value::DOUBLE) > 0 AND regr_syy(polygon_sentiment_mean::DOUBLE, fear_greed_value::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_sentiment_mean::DOUBLE, fear_greed_value::DOUBLE) / sqrt(regr_sxx(polygon_sentiment_mean::DOUBLE, fear_greed_value::DOUBLE) * regr_syy(polygon_sentiment_mean::DOUBLE, fear_greed_value::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_sentiment_mean' AS col_a, 'fear_greed_numeric' AS col_b, regr_count(polygon_sentiment_mean::DOUBLE, fear_greed_numeric::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_sentiment_mean::DOUBLE, fear_greed_numeric::DOUBLE) >= 2 AND regr_sxx(polygon_sentiment_mean::DOUBLE, fear_greed_numeric::DOUBLE) > 0 AND regr_syy(polygon_sentiment_mean::DOUBLE, fear_greed_numeric::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_sentiment_mean::DOUBLE, fear_greed_numeric::DOUBLE) / sqrt(regr_sxx(polygon_sentiment_mean::DOUBLE, fear_greed_numeric::DOUBLE) * regr_syy(polygon_sentiment_mean::DOUBLE, fear_greed_numeric::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_positive_pct' AS col_a, 'volatility_21d' AS col_b, regr_count(polygon_positive_pct::DOUBLE, volatility_21d::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_positive_pct::DOUBLE, volatility_21d::DOUBLE) >= 2 AND regr_sxx(polygon_positive_pct::DOUBLE, volatility_21d::DOUBLE) > 0 AND regr_syy(polygon_positive_pct::DOUBLE, volatility_21d::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_positive_pct::DOUBLE, volatility_21d::DOUBLE) / sqrt(regr_sxx(polygon_positive_pct::DOUBLE, volatility_21d::DOUBLE) * regr_syy(polygon_positive_pct::DOUBLE, volatility_21d::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_positive_pct' AS col_a, 'parkinson_vol' AS col_b, regr_count(polygon_positive_pct::DOUBLE, parkinson_vol::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_positive_pct::DOUBLE, parkinson_vol::DOUBLE) >= 2 AND regr_sxx(polygon_positive_pct::DOUBLE, parkinson_vol::DOUBLE) > 0 AND regr_syy(polygon_positive_pct::DOUBLE, parkinson_vol::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_positive_pct::DOUBLE, parkinson_vol::DOUBLE) / sqrt(regr_sxx(polygon_positive_pct::DOUBLE, parkinson_vol::DOUBLE) * regr_syy(polygon_positive_pct::DOUBLE, parkinson_vol::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_positive_pct' AS col_a, 'returns' AS col_b, regr_count(polygon_positive_pct::DOUBLE, returns::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_positive_pct::DOUBLE, returns::DOUBLE) >= 2 AND regr_sxx(polygon_positive_pct::DOUBLE, returns::DOUBLE) > 0 AND regr_syy(polygon_positive_pct::DOUBLE, returns::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_positive_pct::DOUBLE, returns::DOUBLE) / sqrt(regr_sxx(polygon_positive_pct::DOUBLE, returns::DOUBLE) * regr_syy(polygon_positive_pct::DOUBLE, returns::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_positive_pct' AS col_a, 'intraday_range' AS col_b, regr_count(polygon_positive_pct::DOUBLE, intraday_range::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_positive_pct::DOUBLE, intraday_range::DOUBLE) >= 2 AND regr_sxx(polygon_positive_pct::DOUBLE, intraday_range::DOUBLE) > 0 AND regr_syy(polygon_positive_pct::DOUBLE, intraday_range::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_positive_pct::DOUBLE, intraday_range::DOUBLE) / sqrt(regr_sxx(polygon_positive_pct::DOUBLE, intraday_range::DOUBLE) * regr_syy(polygon_positive_pct::DOUBLE, intraday_range::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_positive_pct' AS col_a, 'vix' AS col_b, regr_count(polygon_positive_pct::DOUBLE, vix::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_positive_pct::DOUBLE, vix::DOUBLE) >= 2 AND regr_sxx(polygon_positive_pct::DOUBLE, vix::DOUBLE) > 0 AND regr_syy(polygon_positive_pct::DOUBLE, vix::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_positive_pct::DOUBLE, vix::DOUBLE) / sqrt(regr_sxx(polygon_positive_pct::DOUBLE, vix::DOUBLE) * regr_syy(polygon_positive_pct::DOUBLE, vix::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_positive_pct' AS col_a, 'treasury_yield' AS col_b, regr_count(polygon_positive_pct::DOUBLE, treasury_yield::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_positive_pct::DOUBLE, treasury_yield::DOUBLE) >= 2 AND regr_sxx(polygon_positive_pct::DOUBLE, treasury_yield::DOUBLE) > 0 AND regr_syy(polygon_positive_pct::DOUBLE, treasury_yield::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_positive_pct::DOUBLE, treasury_yield::DOUBLE) / sqrt(regr_sxx(polygon_positive_pct::DOUBLE, treasury_yield::DOUBLE) * regr_syy(polygon_positive_pct::DOUBLE, treasury_yield::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_positive_pct' AS col_a, 'covid_trend' AS col_b, regr_count(polygon_positive_pct::DOUBLE, covid_trend::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_positive_pct::DOUBLE, covid_trend::DOUBLE) >= 2 AND regr_sxx(polygon_positive_pct::DOUBLE, covid_trend::DOUBLE) > 0 AND regr_syy(polygon_positive_pct::DOUBLE, covid_trend::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_positive_pct::DOUBLE, covid_trend::DOUBLE) / sqrt(regr_sxx(polygon_positive_pct::DOUBLE, covid_trend::DOUBLE) * regr_syy(polygon_positive_pct::DOUBLE, covid_trend::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_positive_pct' AS col_a, 'fear_greed_value' AS col_b, regr_count(polygon_positive_pct::DOUBLE, fear_greed_value::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_positive_pct::DOUBLE, fear_greed_value::DOUBLE) >= 2 AND regr_sxx(polygon_positive_pct::DOUBLE, fear_greed_value::DOUBLE) > 0 AND regr_syy(polygon_positive_pct::DOUBLE, fear_greed_value::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_positive_pct::DOUBLE, fear_greed_value::DOUBLE) / sqrt(regr_sxx(polygon_positive_pct::DOUBLE, fear_greed_value::DOUBLE) * regr_syy(polygon_positive_pct::DOUBLE, fear_greed_value::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_positive_pct' AS col_a, 'fear_greed_numeric' AS col_b, regr_count(polygon_positive_pct::DOUBLE, fear_greed_numeric::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_positive_pct::DOUBLE, fear_greed_numeric::DOUBLE) >= 2 AND regr_sxx(polygon_positive_pct::DOUBLE, fear_greed_numeric::DOUBLE) > 0 AND regr_syy(polygon_positive_pct::DOUBLE, fear_greed_numeric::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_positive_pct::DOUBLE, fear_greed_numeric::DOUBLE) / sqrt(regr_sxx(polygon_positive_pct::DOUBLE, fear_greed_numeric::DOUBLE) * regr_syy(polygon_positive_pct::DOUBLE, fear_greed_numeric::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_positive_pct' AS col_a, 'polygon_sentiment_mean' AS col_b, regr_count(polygon_positive_pct::DOUBLE, polygon_sentiment_mean::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_positive_pct::DOUBLE, polygon_sentiment_mean::DOUBLE) >= 2 AND regr_sxx(polygon_positive_pct::DOUBLE, polygon_sentiment_mean::DOUBLE) > 0 AND regr_syy(polygon_positive_pct::DOUBLE, polygon_sentiment_mean::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_positive_pct::DOUBLE, polygon_sentiment_mean::DOUBLE) / sqrt(regr_sxx(polygon_positive_pct::DOUBLE, polygon_sentiment_mean::DOUBLE) * regr_syy(polygon_positive_pct::DOUBLE, polygon_sentiment_mean::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_negative_pct' AS col_a, 'volatility_21d' AS col_b, regr_count(polygon_negative_pct::DOUBLE, volatility_21d::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_negative_pct::DOUBLE, volatility_21d::DOUBLE) >= 2 AND regr_sxx(polygon_negative_pct::DOUBLE, volatility_21d::DOUBLE) > 0 AND regr_syy(polygon_negative_pct::DOUBLE, volatility_21d::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_negative_pct::DOUBLE, volatility_21d::DOUBLE) / sqrt(regr_sxx(polygon_negative_pct::DOUBLE, volatility_21d::DOUBLE) * regr_syy(polygon_negative_pct::DOUBLE, volatility_21d::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_negative_pct' AS col_a, 'parkinson_vol' AS col_b, regr_count(polygon_negative_pct::DOUBLE, parkinson_vol::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_negative_pct::DOUBLE, parkinson_vol::DOUBLE) >= 2 AND regr_sxx(polygon_negative_pct::DOUBLE, parkinson_vol::DOUBLE) > 0 AND regr_syy(polygon_negative_pct::DOUBLE, parkinson_vol::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_negative_pct::DOUBLE, parkinson_vol::DOUBLE) / sqrt(regr_sxx(polygon_negative_pct::DOUBLE, parkinson_vol::DOUBLE) * regr_syy(polygon_negative_pct::DOUBLE, parkinson_vol::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_negative_pct' AS col_a, 'returns' AS col_b, regr_count(polygon_negative_pct::DOUBLE, returns::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_negative_pct::DOUBLE, returns::DOUBLE) >= 2 AND regr_sxx(polygon_negative_pct::DOUBLE, returns::DOUBLE) > 0 AND regr_syy(polygon_negative_pct::DOUBLE, returns::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_negative_pct::DOUBLE, returns::DOUBLE) / sqrt(regr_sxx(polygon_negative_pct::DOUBLE, returns::DOUBLE) * regr_syy(polygon_negative_pct::DOUBLE, returns::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_negative_pct' AS col_a, 'intraday_range' AS col_b, regr_count(polygon_negative_pct::DOUBLE, intraday_range::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_negative_pct::DOUBLE, intraday_range::DOUBLE) >= 2 AND regr_sxx(polygon_negative_pct::DOUBLE, intraday_range::DOUBLE) > 0 AND regr_syy(polygon_negative_pct::DOUBLE, intraday_range::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_negative_pct::DOUBLE, intraday_range::DOUBLE) / sqrt(regr_sxx(polygon_negative_pct::DOUBLE, intraday_range::DOUBLE) * regr_syy(polygon_negative_pct::DOUBLE, intraday_range::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_negative_pct' AS col_a, 'vix' AS col_b, regr_count(polygon_negative_pct::DOUBLE, vix::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_negative_pct::DOUBLE, vix::DOUBLE) >= 2 AND regr_sxx(polygon_negative_pct::DOUBLE, vix::DOUBLE) > 0 AND regr_syy(polygon_negative_pct::DOUBLE, vix::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_negative_pct::DOUBLE, vix::DOUBLE) / sqrt(regr_sxx(polygon_negative_pct::DOUBLE, vix::DOUBLE) * regr_syy(polygon_negative_pct::DOUBLE, vix::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_negative_pct' AS col_a, 'treasury_yield' AS col_b, regr_count(polygon_negative_pct::DOUBLE, treasury_yield::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_negative_pct::DOUBLE, treasury_yield::DOUBLE) >= 2 AND regr_sxx(polygon_negative_pct::DOUBLE, treasury_yield::DOUBLE) > 0 AND regr_syy(polygon_negative_pct::DOUBLE, treasury_yield::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_negative_pct::DOUBLE, treasury_yield::DOUBLE) / sqrt(regr_sxx(polygon_negative_pct::DOUBLE, treasury_yield::DOUBLE) * regr_syy(polygon_negative_pct::DOUBLE, treasury_yield::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_negative_pct' AS col_a, 'covid_trend' AS col_b, regr_count(polygon_negative_pct::DOUBLE, covid_trend::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_negative_pct::DOUBLE, covid_trend::DOUBLE) >= 2 AND regr_sxx(polygon_negative_pct::DOUBLE, covid_trend::DOUBLE) > 0 AND regr_syy(polygon_negative_pct::DOUBLE, covid_trend::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_negative_pct::DOUBLE, covid_trend::DOUBLE) / sqrt(regr_sxx(polygon_negative_pct::DOUBLE, covid_trend::DOUBLE) * regr_syy(polygon_negative_pct::DOUBLE, covid_trend::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_negative_pct' AS col_a, 'fear_greed_value' AS col_b, regr_count(polygon_negative_pct::DOUBLE, fear_greed_value::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_negative_pct::DOUBLE, fear_greed_value::DOUBLE) >= 2 AND regr_sxx(polygon_negative_pct::DOUBLE, fear_greed_value::DOUBLE) > 0 AND regr_syy(polygon_negative_pct::DOUBLE, fear_greed_value::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_negative_pct::DOUBLE, fear_greed_value::DOUBLE) / sqrt(regr_sxx(polygon_negative_pct::DOUBLE, fear_greed_value::DOUBLE) * regr_syy(polygon_negative_pct::DOUBLE, fear_greed_value::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_negative_pct' AS col_a, 'fear_greed_numeric' AS col_b, regr_count(polygon_negative_pct::DOUBLE, fear_greed_numeric::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_negative_pct::DOUBLE, fear_greed_numeric::DOUBLE) >= 2 AND regr_sxx(polygon_negative_pct::DOUBLE, fear_greed_numeric::DOUBLE) > 0 AND regr_syy(polygon_negative_pct::DOUBLE, fear_greed_numeric::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_negative_pct::DOUBLE, fear_greed_numeric::DOUBLE) / sqrt(regr_sxx(polygon_negative_pct::DOUBLE, fear_greed_numeric::DOUBLE) * regr_syy(polygon_negative_pct::DOUBLE, fear_greed_numeric::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_negative_pct' AS col_a, 'polygon_sentiment_mean' AS col_b, regr_count(polygon_negative_pct::DOUBLE, polygon_sentiment_mean::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_negative_pct::DOUBLE, polygon_sentiment_mean::DOUBLE) >= 2 AND regr_sxx(polygon_negative_pct::DOUBLE, polygon_sentiment_mean::DOUBLE) > 0 AND regr_syy(polygon_negative_pct::DOUBLE, polygon_sentiment_mean::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_negative_pct::DOUBLE, polygon_sentiment_mean::DOUBLE) / sqrt(regr_sxx(polygon_negative_pct::DOUBLE, polygon_sentiment_mean::DOUBLE) * regr_syy(polygon_negative_pct::DOUBLE, polygon_sentiment_mean::DOUBLE)))) END AS r FROM clean
    UNION ALL SELECT 'polygon_negative_pct' AS col_a, 'polygon_positive_pct' AS col_b, regr_count(polygon_negative_pct::DOUBLE, polygon_positive_pct::DOUBLE) AS n_pairs, CASE WHEN regr_count(polygon_negative_pct::DOUBLE, polygon_positive_pct::DOUBLE) >= 2 AND regr_sxx(polygon_negative_pct::DOUBLE, polygon_positive_pct::DOUBLE) > 0 AND regr_syy(polygon_negative_pct::DOUBLE, polygon_positive_pct::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(polygon_negative_pct::DOUBLE, polygon_positive_pct::DOUBLE) / sqrt(regr_sxx(polygon_negative_pct::DOUBLE, polygon_positive_pct::DOUBLE) * regr_syy(polygon_negative_pct::DOUBLE, polygon_positive_pct::DOUBLE)))) END AS r FROM clean
)
