-- chain: panel_chain
-- The 33-column panel: one row per market-feature ticker-day with the side series joined by date.
SELECT * FROM panel
