-- chain: panel_chain
-- The clean panel: per-ticker fill of market and news columns, warm-up rows dropped.
SELECT * FROM clean
