-- Weekly search interest (earliest chunk wins) carried forward onto the daily calendar.
WITH weekly AS (
    SELECT date, arg_min(interest, chunk_year)::DOUBLE AS interest
    FROM search_interest
    WHERE date >= DATE '2020-01-01' AND date <= DATE '2026-01-01'
    GROUP BY date
), cal AS (
    SELECT CAST(d AS DATE) AS date
    FROM range(DATE '2020-01-01', DATE '2026-01-02', INTERVAL 1 DAY) t(d)
)
SELECT cal.date,
       coalesce(last_value(weekly.interest IGNORE NULLS) OVER (ORDER BY cal.date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS covid_trend
FROM cal LEFT JOIN weekly USING (date)
