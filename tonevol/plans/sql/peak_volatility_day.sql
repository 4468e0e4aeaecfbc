-- chain: panel_chain
-- Each ticker's peak realised volatility and its earliest date.
SELECT ticker, arg_max(date, (volatility_21d, -epoch(date))) AS peak_date, max(volatility_21d) AS peak_vol
FROM clean WHERE volatility_21d IS NOT NULL GROUP BY ticker
