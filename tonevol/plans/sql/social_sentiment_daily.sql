-- chain: panel_chain
-- Daily social sentiment on the calendar, each measure carried forward on its own.
SELECT * FROM social_dense
