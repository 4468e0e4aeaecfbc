-- Lexicon scoring of the rows of `docs` (doc_key, text): one row per token with its
-- position, the lexicon joined on the lower-cased token, the three preceding kinds
-- taken with lag, and the rules applied in the order of distance.
lex AS (
    SELECT lower(token) AS token, kind, valence::DOUBLE AS valence FROM sentiment_lexicon
    WHERE token IS NOT NULL AND kind IS NOT NULL
),
doc_tokens AS (
    SELECT doc_key,
           list_filter(
               list_transform(
                   regexp_split_to_array(coalesce(text, ''),
                       '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
                   lambda t: regexp_replace(t, '^\p{P}+|\p{P}+$', '', 'g')),
               lambda t: length(t) > 0) AS toks,
           coalesce(length(text) - length(replace(text, '!', '')), 0) AS n_bang,
           coalesce(length(text) - length(replace(text, '?', '')), 0) AS n_q
    FROM docs
),
tok AS (
    SELECT doc_key, unnest(toks) AS t, unnest(range(1, len(toks) + 1)) AS i FROM doc_tokens
),
ann AS (
    SELECT tok.doc_key, tok.i, tok.t,
           (upper(tok.t) = tok.t AND lower(tok.t) <> tok.t) AS caps,
           lex.kind, lex.valence,
           lag(lex.kind, 1) OVER w AS k1, lag(tok.i, 1) OVER w AS i1,
           lag(lex.kind, 2) OVER w AS k2, lag(tok.i, 2) OVER w AS i2,
           lag(lex.kind, 3) OVER w AS k3, lag(tok.i, 3) OVER w AS i3
    FROM tok LEFT JOIN lex ON lower(tok.t) = lex.token
    WINDOW w AS (PARTITION BY tok.doc_key ORDER BY tok.i)
),
doc_facts AS (
    SELECT doc_key, bool_or(caps) AND bool_or(NOT caps AND lower(t) <> upper(t)) AS cap_diff,
           min(i) FILTER (WHERE lower(t) = 'but') AS but_i
    FROM ann GROUP BY doc_key
),
v0 AS (
    SELECT a.doc_key, a.i, f.but_i,
           CASE WHEN a.caps AND f.cap_diff THEN a.valence + CASE WHEN a.valence > 0 THEN 0.733 ELSE -0.733 END
                ELSE a.valence END AS v,
           CASE WHEN a.i1 = a.i - 1 THEN a.k1 WHEN a.i2 = a.i - 1 THEN a.k2 WHEN a.i3 = a.i - 1 THEN a.k3 END AS d1,
           CASE WHEN a.i1 = a.i - 2 THEN a.k1 WHEN a.i2 = a.i - 2 THEN a.k2 WHEN a.i3 = a.i - 2 THEN a.k3 END AS d2,
           CASE WHEN a.i1 = a.i - 3 THEN a.k1 WHEN a.i2 = a.i - 3 THEN a.k2 WHEN a.i3 = a.i - 3 THEN a.k3 END AS d3,
           len(list_filter([d1, d2, d3], lambda k: k = 'negator')) AS n_neg
    FROM ann a JOIN doc_facts f USING (doc_key)
    WHERE a.kind = 'word' AND a.valence IS NOT NULL
),
v1 AS (
    SELECT doc_key, i, but_i, d2, d3, n_neg,
           CASE d1 WHEN 'booster' THEN v + CASE WHEN v < 0 THEN -0.293 ELSE 0.293 END
                   WHEN 'dampener' THEN v - CASE WHEN v < 0 THEN -0.293 ELSE 0.293 END ELSE v END AS v
    FROM v0
),
v2 AS (
    SELECT doc_key, i, but_i, d3, n_neg,
           CASE d2 WHEN 'booster' THEN v + CASE WHEN v < 0 THEN -0.293 ELSE 0.293 END * 0.95
                   WHEN 'dampener' THEN v - CASE WHEN v < 0 THEN -0.293 ELSE 0.293 END * 0.95 ELSE v END AS v
    FROM v1
),
v3 AS (
    SELECT doc_key,
           CASE d3 WHEN 'booster' THEN v + CASE WHEN v < 0 THEN -0.293 ELSE 0.293 END * 0.9
                   WHEN 'dampener' THEN v - CASE WHEN v < 0 THEN -0.293 ELSE 0.293 END * 0.9 ELSE v END
           * power(-0.74, n_neg) * CASE WHEN but_i IS NULL THEN 1.0 WHEN i < but_i THEN 0.5 WHEN i > but_i THEN 1.5 ELSE 1.0 END AS v
    FROM v2
),
doc_sums AS (SELECT doc_key, sum(v) AS s FROM v3 GROUP BY doc_key),
scores AS (
    SELECT d.doc_key,
           CASE WHEN ds.s IS NULL THEN 0.0 ELSE round(e.s2 / sqrt(e.s2 * e.s2 + 15), 4) END AS score
    FROM doc_tokens d
    LEFT JOIN doc_sums ds USING (doc_key)
    LEFT JOIN LATERAL (
        SELECT CASE WHEN ds.s > 0 THEN ds.s + amp WHEN ds.s < 0 THEN ds.s - amp ELSE 0.0 END AS s2
        FROM (SELECT least(d.n_bang, 4) * 0.292
                     + CASE WHEN d.n_q > 3 THEN 0.96 WHEN d.n_q > 1 THEN d.n_q * 0.18 ELSE 0.0 END AS amp)
    ) e ON TRUE
)
