-- chain: panel_chain
-- Volatility and return profile per ticker with an annualised Sharpe ratio.
SELECT ticker, count(volatility_21d) AS n_obs, avg(volatility_21d) AS mean_vol,
       quantile_cont(volatility_21d, 0.5) AS median_vol, max(volatility_21d) AS max_vol,
       avg(returns) AS mean_return, stddev_samp(returns) AS std_return,
       CASE WHEN stddev_samp(returns) > 0 THEN avg(returns) / stddev_samp(returns) * sqrt(252) END AS sharpe
FROM clean GROUP BY ticker
