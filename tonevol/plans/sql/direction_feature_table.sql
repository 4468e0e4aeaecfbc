-- chain: panel_chain
-- Labelled complete rows split in time at the 0.8 quantile of their day numbers.
, lab AS (
    SELECT *, lead(parkinson_vol) OVER (PARTITION BY ticker ORDER BY date) AS vol_next FROM clean
), kept AS (
    SELECT ticker, date, vix, treasury_yield, covid_trend, volatility_21d, parkinson_vol, returns, volume_change,
           intraday_range, polygon_sentiment_mean, polygon_positive_pct, polygon_negative_pct, fear_greed_numeric,
           fear_greed_value, CAST(CASE WHEN vol_next - parkinson_vol > 0 THEN 1 ELSE 0 END AS INTEGER) AS vol_up
    FROM lab
    WHERE vol_next IS NOT NULL AND vix IS NOT NULL AND treasury_yield IS NOT NULL AND covid_trend IS NOT NULL
      AND volatility_21d IS NOT NULL AND parkinson_vol IS NOT NULL AND returns IS NOT NULL AND volume_change IS NOT NULL
      AND intraday_range IS NOT NULL AND polygon_sentiment_mean IS NOT NULL AND polygon_positive_pct IS NOT NULL
      AND polygon_negative_pct IS NOT NULL AND fear_greed_numeric IS NOT NULL AND fear_greed_value IS NOT NULL
), cut AS (SELECT quantile_cont(date - DATE '1970-01-01', 0.8) AS c FROM kept)
SELECT kept.*, CASE WHEN date - DATE '1970-01-01' <= cut.c THEN 'train' ELSE 'test' END AS split FROM kept, cut
