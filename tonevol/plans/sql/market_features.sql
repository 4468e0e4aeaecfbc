-- Market features per ticker-day: latest fetch per (ticker, date) in the study window,
-- log returns, 21-row realised and Parkinson volatility, volume change and intraday range.
WITH bars AS (
    SELECT ticker, date,
           arg_max(open, fetched_at) AS open, arg_max(high, fetched_at) AS high,
           arg_max(low, fetched_at) AS low, arg_max(close, fetched_at) AS close,
           arg_max(volume, fetched_at) AS volume
    FROM price_bars
    WHERE date >= DATE '2020-01-01' AND date < DATE '2026-01-01'
    GROUP BY ticker, date
), lagged AS (
    SELECT *,
           CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS returns,
           CASE WHEN high > 0 AND low > 0 THEN abs(ln(high / low)) / sqrt(4 * ln(2)) END AS pk,
           CASE WHEN volume > 0 AND lag(volume) OVER w > 0
                THEN ln(volume::DOUBLE / lag(volume) OVER w) END AS volume_change,
           CASE WHEN close <> 0 THEN (high - low) / close END AS intraday_range
    FROM bars
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, ticker, open, high, low, close, volume, returns,
       CASE WHEN count(returns) OVER f = 21 THEN stddev_samp(returns) OVER f * sqrt(252) END AS volatility_21d,
       CASE WHEN count(pk) OVER f = 21 THEN avg(pk) OVER f * sqrt(252) END AS parkinson_vol,
       volume_change, intraday_range
FROM lagged
WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
