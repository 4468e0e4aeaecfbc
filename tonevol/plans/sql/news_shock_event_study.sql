-- chain: panel_chain
-- Mean abnormal return k rows around strongly negative ticker-news days, k = -5..5.
, mkt AS (SELECT date, returns AS market_return, treasury_yield / 100.0 / 252 AS rf_daily FROM clean WHERE ticker = 'IDX')
, excess AS (
    SELECT c.ticker, c.date, c.returns, m.market_return, m.rf_daily, m.market_return - m.rf_daily AS excess_mkt,
           c.returns - m.rf_daily AS excess_stock
    FROM clean c JOIN mkt m USING (date)
    WHERE c.ticker <> 'IDX' AND c.returns IS NOT NULL AND m.market_return IS NOT NULL AND m.rf_daily IS NOT NULL
)
, model AS (
    SELECT ticker, regr_slope(excess_stock, excess_mkt) AS beta, regr_intercept(excess_stock, excess_mkt) AS alpha,
           regr_r2(excess_stock, excess_mkt) AS r_squared, count(*) AS n_obs
    FROM excess GROUP BY ticker HAVING count(*) >= 50 AND regr_sxx(excess_stock, excess_mkt) > 0
)
, ar AS (
    SELECT e.ticker, e.date, e.returns, e.rf_daily + m.beta * e.excess_mkt AS expected_return,
           e.returns - (e.rf_daily + m.beta * e.excess_mkt) AS abnormal_return
    FROM excess e JOIN model m USING (ticker)
)
, shifted AS (
    SELECT ticker, date, lag(abnormal_return, 5) OVER w AS k0, lag(abnormal_return, 4) OVER w AS k1, lag(abnormal_return, 3) OVER w AS k2, lag(abnormal_return, 2) OVER w AS k3, lag(abnormal_return, 1) OVER w AS k4, abnormal_return AS k5, lead(abnormal_return, 1) OVER w AS k6, lead(abnormal_return, 2) OVER w AS k7, lead(abnormal_return, 3) OVER w AS k8, lead(abnormal_return, 4) OVER w AS k9, lead(abnormal_return, 5) OVER w AS k10 FROM ar WINDOW w AS (PARTITION BY ticker ORDER BY date)
), events AS (
    SELECT ticker, date FROM scored_news WHERE date >= DATE '2020-01-01' AND date <= DATE '2026-01-01'
    GROUP BY ticker, date HAVING avg(score) < -0.2
), hit AS (SELECT s.* FROM shifted s JOIN events USING (ticker, date))
, per AS (
    SELECT CAST(-5 AS INTEGER) AS "offset", count(k0) AS n_events, avg(k0) AS mean_ar FROM hit
    UNION ALL SELECT CAST(-4 AS INTEGER) AS "offset", count(k1) AS n_events, avg(k1) AS mean_ar FROM hit
    UNION ALL SELECT CAST(-3 AS INTEGER) AS "offset", count(k2) AS n_events, avg(k2) AS mean_ar FROM hit
    UNION ALL SELECT CAST(-2 AS INTEGER) AS "offset", count(k3) AS n_events, avg(k3) AS mean_ar FROM hit
    UNION ALL SELECT CAST(-1 AS INTEGER) AS "offset", count(k4) AS n_events, avg(k4) AS mean_ar FROM hit
    UNION ALL SELECT CAST(0 AS INTEGER) AS "offset", count(k5) AS n_events, avg(k5) AS mean_ar FROM hit
    UNION ALL SELECT CAST(1 AS INTEGER) AS "offset", count(k6) AS n_events, avg(k6) AS mean_ar FROM hit
    UNION ALL SELECT CAST(2 AS INTEGER) AS "offset", count(k7) AS n_events, avg(k7) AS mean_ar FROM hit
    UNION ALL SELECT CAST(3 AS INTEGER) AS "offset", count(k8) AS n_events, avg(k8) AS mean_ar FROM hit
    UNION ALL SELECT CAST(4 AS INTEGER) AS "offset", count(k9) AS n_events, avg(k9) AS mean_ar FROM hit
    UNION ALL SELECT CAST(5 AS INTEGER) AS "offset", count(k10) AS n_events, avg(k10) AS mean_ar FROM hit
)
SELECT "offset", n_events, mean_ar, sum(mean_ar) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_mean_ar FROM per
