-- chain: panel_chain
-- Scored posts of the first candidate source with at least 100 in-window posts.
SELECT source, post_id, date, text, label, score FROM scored_posts
