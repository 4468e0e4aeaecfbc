-- chain: panel_chain
-- Pooled daily news sentiment on the calendar, measures carried forward, counts 0 on empty days.
SELECT * FROM news_dense
