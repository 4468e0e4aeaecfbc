-- chain: panel_chain
-- Market-model expected and abnormal return per stock-day.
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
SELECT * FROM ar
