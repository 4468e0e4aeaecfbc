-- chain: text_scoring
-- One lexicon tone in [-1, 1] per distinct article and post.
SELECT split_part(doc_key, '|', 1) AS source, split_part(doc_key, '|', 2) AS doc_id, score FROM scores
