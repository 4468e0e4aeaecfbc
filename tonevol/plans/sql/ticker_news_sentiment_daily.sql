-- chain: panel_chain
-- News measures per (ticker, date) within the calendar, no fill.
SELECT ticker, date, avg(score) AS mean_score, avg(CASE WHEN score > 0.2 THEN 1 ELSE 0 END) AS positive_pct,
       avg(CASE WHEN score < -0.2 THEN 1 ELSE 0 END) AS negative_pct, count(*) AS n_articles
FROM scored_news WHERE date >= DATE '2020-01-01' AND date <= DATE '2026-01-01'
GROUP BY ticker, date
