-- chain: panel_chain
-- Current and next-day Parkinson volatility per mood label (NULL its own group).
, nxt AS (SELECT *, lead(parkinson_vol) OVER (PARTITION BY ticker ORDER BY date) AS vol_next FROM clean)
SELECT fear_greed_label, count(*) AS n_rows, avg(parkinson_vol) AS mean_parkinson_vol, avg(vol_next) AS mean_vol_next,
       avg(returns) AS mean_returns
FROM nxt GROUP BY fear_greed_label
