-- chain: panel_chain
-- Box-plot statistics of realised volatility per ticker, ranked by median.
, v AS (SELECT ticker, volatility_21d AS v FROM clean WHERE volatility_21d IS NOT NULL)
, q AS (
    SELECT ticker, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY ticker
), w AS (
    SELECT q.*, min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
           max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
    FROM q JOIN v USING (ticker) GROUP BY ALL
), f AS (
    SELECT w.ticker, count(*) FILTER (WHERE v.v < w.whisker_low OR v.v > w.whisker_high) AS n_fliers
    FROM w JOIN v USING (ticker) GROUP BY w.ticker
)
SELECT w.ticker, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high, f.n_fliers,
       CAST(row_number() OVER (ORDER BY w.median DESC, w.ticker) AS INTEGER) AS median_rank,
       (SELECT quantile_cont(v, 0.5) FROM v) AS overall_median
FROM w JOIN f USING (ticker)
