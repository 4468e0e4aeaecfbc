-- Volatility-index and 10-year-yield closes aligned by date (no fill).
SELECT date,
       max(CASE WHEN series = '^VOLA' THEN close END)::DOUBLE AS vix,
       max(CASE WHEN series = '^TENY' THEN close END)::DOUBLE AS treasury_yield
FROM index_levels
WHERE series IN ('^VOLA', '^TENY') AND date >= DATE '2020-01-01' AND date < DATE '2026-01-01'
GROUP BY date
