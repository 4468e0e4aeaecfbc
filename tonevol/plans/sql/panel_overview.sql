-- chain: panel_chain
-- Shape, period and tickers of the panel, and counts of the clean panel.
SELECT (SELECT count(*) FROM panel) AS n_rows, CAST(33 AS INTEGER) AS n_columns,
       (SELECT min(date) FROM panel) AS min_date, (SELECT max(date) FROM panel) AS max_date,
       (SELECT count(DISTINCT ticker) FROM panel) AS n_tickers,
       (SELECT string_agg(DISTINCT ticker, ', ' ORDER BY ticker) FROM panel) AS tickers,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM clean WHERE ticker = 'IDX') AS benchmark_rows,
       (SELECT count(DISTINCT round(polygon_sentiment_mean, 12)) FROM clean) AS n_distinct_polygon,
       (SELECT count(DISTINCT round(twitter_sentiment_mean, 12)) FROM clean) AS n_distinct_twitter
