-- From the raw tables to the clean panel: bar features, daily side series, news and post
-- extraction, lexicon scoring, the 33-column panel and its per-ticker fill.
bars AS (
    SELECT ticker, date,
           arg_max(open, fetched_at) AS open, arg_max(high, fetched_at) AS high,
           arg_max(low, fetched_at) AS low, arg_max(close, fetched_at) AS close,
           arg_max(volume, fetched_at) AS volume
    FROM price_bars
    WHERE date >= DATE '2020-01-01' AND date < DATE '2026-01-01'
    GROUP BY ticker, date
), lagged AS (
    SELECT *,
           CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS returns,
           CASE WHEN high > 0 AND low > 0 THEN abs(ln(high / low)) / sqrt(4 * ln(2)) END AS pk,
           CASE WHEN volume > 0 AND lag(volume) OVER w > 0
                THEN ln(volume::DOUBLE / lag(volume) OVER w) END AS volume_change,
           CASE WHEN close <> 0 THEN (high - low) / close END AS intraday_range
    FROM bars
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
, features AS (
SELECT date, ticker, open, high, low, close, volume, returns,
       CASE WHEN count(returns) OVER f = 21 THEN stddev_samp(returns) OVER f * sqrt(252) END AS volatility_21d,
       CASE WHEN count(pk) OVER f = 21 THEN avg(pk) OVER f * sqrt(252) END AS parkinson_vol,
       volume_change, intraday_range
FROM lagged
WINDOW f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
),
cal AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2020-01-01', DATE '2026-01-02', INTERVAL 1 DAY) t(d)
),
macro AS (
SELECT date,
       max(CASE WHEN series = '^VOLA' THEN close END)::DOUBLE AS vix,
       max(CASE WHEN series = '^TENY' THEN close END)::DOUBLE AS treasury_yield
FROM index_levels
WHERE series IN ('^VOLA', '^TENY') AND date >= DATE '2020-01-01' AND date < DATE '2026-01-01'
GROUP BY date
),
weekly AS (
    SELECT date, arg_min(interest, chunk_year)::DOUBLE AS interest
    FROM search_interest
    WHERE date >= DATE '2020-01-01' AND date <= DATE '2026-01-01'
    GROUP BY date
),
covid AS (
SELECT cal.date,
       coalesce(last_value(weekly.interest IGNORE NULLS) OVER (ORDER BY cal.date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS covid_trend
FROM cal LEFT JOIN weekly USING (date)
),
fg_fetches AS (
    SELECT fetched_at, json_extract(body, '$.data') AS data
    FROM fear_greed_feed
    WHERE http_status = 200 AND json_valid(body)
), fg_entries AS (
    SELECT fetched_at, e.idx AS pos, e.entry
    FROM fg_fetches,
         LATERAL (SELECT unnest(range(json_array_length(data)::BIGINT)) AS idx) r,
         LATERAL (SELECT r.idx AS idx, json_extract(data, '$[' || r.idx || ']') AS entry) e
    WHERE json_type(data) = 'ARRAY'
), fg_typed AS (
    SELECT fetched_at, pos,
           trim(json_extract_string(entry, '$.value')) AS value,
           json_extract_string(entry, '$.value_classification') AS label,
           trim(json_extract_string(entry, '$.timestamp')) AS ts
    FROM fg_entries
), fg_valid AS (
    SELECT fetched_at, pos, CAST(value AS INTEGER) AS v, label,
           CAST(to_timestamp(CAST(ts AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS date
    FROM fg_typed
    WHERE regexp_full_match(value, '[+-]?[0-9]+') AND regexp_full_match(ts, '[+-]?[0-9]+')
      AND label IS NOT NULL
), fg_picked AS (
    SELECT date, arg_max(v, (fetched_at, -pos)) AS v, arg_max(label, (fetched_at, -pos)) AS label
    FROM fg_valid
    WHERE date >= DATE '2020-01-01' AND date < DATE '2026-01-01'
    GROUP BY date
)
, mood AS (
SELECT date, v AS fear_greed_value, lower(label) AS fear_greed_label,
       CASE WHEN v <= 25 THEN -1.0 WHEN v <= 45 THEN -0.5 WHEN v <= 55 THEN 0.0
            WHEN v <= 75 THEN 0.5 ELSE 1.0 END AS fear_greed_numeric
FROM fg_picked
),
news_pages AS (
    SELECT response_id, request_ticker, fetched_at, json_extract(body, '$.results') AS results
    FROM news_responses
    WHERE http_status = 200 AND json_valid(body)
), news_items AS (
    SELECT p.response_id, p.request_ticker AS ticker, p.fetched_at, r.idx AS pos,
           json_extract(p.results, '$[' || r.idx || ']') AS a
    FROM news_pages p, LATERAL (SELECT unnest(range(json_array_length(p.results)::BIGINT)) AS idx) r
    WHERE json_type(p.results) = 'ARRAY'
), news_typed AS (
    SELECT response_id, ticker, fetched_at, pos,
           json_extract_string(a, '$.id') AS article_id,
           trim(json_extract_string(a, '$.published_utc')) AS pub,
           json_extract_string(a, '$.title') AS title,
           json_extract_string(a, '$.description') AS description
    FROM news_items
), news_parsed AS (
    SELECT *, CASE WHEN regexp_full_match(pub, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)')
                   THEN TRY_CAST(pub AS TIMESTAMPTZ) END AS ts
    FROM news_typed
), news_articles AS (
    SELECT article_id, ticker,
           arg_max(ts, (fetched_at, response_id, -pos)) AS ts,
           arg_max(title, (fetched_at, response_id, -pos)) AS title,
           arg_max(description, (fetched_at, response_id, -pos)) AS description
    FROM news_parsed
    WHERE ts IS NOT NULL AND article_id IS NOT NULL
    GROUP BY article_id, ticker
), extract AS (
    SELECT article_id, ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
           CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS published_at, title, description,
           coalesce(title, '') || ' ' || coalesce(description, '') AS text
    FROM news_articles
),
post_cands AS (
    SELECT 'post_archive' AS source, post_id::BIGINT AS post_id, trim(date::VARCHAR) AS raw, text::VARCHAR AS text,
           NULL::VARCHAR AS label FROM post_archive
    UNION ALL
    SELECT 'social_posts', post_id::BIGINT, trim(created_at::VARCHAR), tweet::VARCHAR, sentiment::VARCHAR FROM social_posts
),
post_parsed AS (
    SELECT source, post_id, text, label,
           CASE WHEN regexp_full_match(raw, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(raw AS DATE)
                WHEN regexp_full_match(raw, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)')
                     THEN CAST(TRY_CAST(raw AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE)
                WHEN regexp_full_match(raw, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?')
                     THEN CAST(TRY_CAST(replace(raw, ' ', 'T') || '+00:00' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE)
                WHEN regexp_full_match(raw, '[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
                     THEN CAST(try_strptime(raw, '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' AS DATE)
           END AS date
    FROM post_cands
),
post_window AS (
    SELECT * FROM post_parsed WHERE date >= DATE '2020-01-01' AND date < DATE '2026-01-01'
),
post_usable AS (
    SELECT source, count(DISTINCT post_id) AS n FROM post_window GROUP BY source
),
post_choice AS (
    SELECT CASE WHEN coalesce((SELECT n FROM post_usable WHERE source = 'post_archive'), 0) >= 100 THEN 'post_archive'
                WHEN coalesce((SELECT n FROM post_usable WHERE source = 'social_posts'), 0) >= 100 THEN 'social_posts'
           END AS source
),
posts AS (
    SELECT source, post_id, any_value(date) AS date, any_value(text) AS text, any_value(label) AS label
    FROM post_window WHERE source = (SELECT source FROM post_choice)
    GROUP BY source, post_id
),
posts_labelled AS (
    SELECT *, CASE WHEN label IN ('positive', 'Positive', 'POSITIVE', '2') THEN 1.0
                   WHEN label IN ('neutral', 'Neutral', 'NEUTRAL', '1') THEN 0.0
                   WHEN label IN ('negative', 'Negative', 'NEGATIVE', '0') THEN -1.0 END AS label_score
    FROM posts
),
docs AS (
    SELECT 'n|' || article_id || '|' || ticker AS doc_key, text FROM extract
    UNION ALL
    SELECT 'p|' || post_id::VARCHAR, CASE WHEN label_score IS NULL THEN text END FROM posts_labelled
),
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
),
scored_news AS (
    SELECT e.*, s.score FROM extract e JOIN scores s ON s.doc_key = 'n|' || e.article_id || '|' || e.ticker
),
scored_posts AS (
    SELECT p.source, p.post_id, p.date, p.text, p.label, coalesce(p.label_score, s.score) AS score
    FROM posts_labelled p JOIN scores s ON s.doc_key = 'p|' || p.post_id::VARCHAR
),
news_daily AS (
    SELECT date, avg(score) AS m, avg(CASE WHEN score > 0.2 THEN 1 ELSE 0 END) AS pos,
           avg(CASE WHEN score < -0.2 THEN 1 ELSE 0 END) AS neg, count(score) AS n
    FROM scored_news WHERE date >= DATE '2020-01-01' AND date <= DATE '2026-01-01' GROUP BY date
),
news_dense AS (
    SELECT cal.date,
           last_value(nd.m IGNORE NULLS) OVER w AS polygon_sentiment_mean,
           last_value(nd.pos IGNORE NULLS) OVER w AS polygon_positive_pct,
           last_value(nd.neg IGNORE NULLS) OVER w AS polygon_negative_pct,
           coalesce(nd.n, 0)::BIGINT AS polygon_article_count
    FROM cal LEFT JOIN news_daily nd USING (date)
    WINDOW w AS (ORDER BY cal.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
social_daily AS (
    SELECT date, avg(score) AS m, stddev_samp(score) AS sd, avg(CASE WHEN score > 0.2 THEN 1 ELSE 0 END) AS pos,
           avg(CASE WHEN score < -0.2 THEN 1 ELSE 0 END) AS neg, count(score) AS n
    FROM scored_posts GROUP BY date
),
social_dense AS (
    SELECT cal.date,
           CASE WHEN ch.source IS NOT NULL THEN last_value(sd.m IGNORE NULLS) OVER w END AS twitter_sentiment_mean,
           CASE WHEN ch.source IS NOT NULL THEN last_value(sd.sd IGNORE NULLS) OVER w END AS twitter_sentiment_std,
           CASE WHEN ch.source IS NOT NULL THEN last_value(sd.pos IGNORE NULLS) OVER w END AS twitter_positive_pct,
           CASE WHEN ch.source IS NOT NULL THEN last_value(sd.neg IGNORE NULLS) OVER w END AS twitter_negative_pct,
           CASE WHEN ch.source IS NOT NULL THEN coalesce(sd.n, 0) END::BIGINT AS twitter_tweet_count,
           coalesce(ch.source, 'none') AS twitter_source
    FROM cal CROSS JOIN post_choice ch LEFT JOIN social_daily sd USING (date)
    WINDOW w AS (ORDER BY cal.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
sides AS (
    SELECT cal.date, macro.vix, macro.treasury_yield, covid.covid_trend,
           mood.fear_greed_value, mood.fear_greed_label, mood.fear_greed_numeric,
           social_dense.twitter_sentiment_mean, social_dense.twitter_sentiment_std,
           social_dense.twitter_positive_pct, social_dense.twitter_negative_pct,
           social_dense.twitter_tweet_count, social_dense.twitter_source,
           news_dense.polygon_sentiment_mean, news_dense.polygon_positive_pct,
           news_dense.polygon_negative_pct, news_dense.polygon_article_count
    FROM cal LEFT JOIN macro USING (date) LEFT JOIN covid USING (date) LEFT JOIN mood USING (date)
         LEFT JOIN social_dense USING (date) LEFT JOIN news_dense USING (date)
),
panel AS (
    SELECT f.date, f.ticker, f.open, f.high, f.low, f.close, f.volume, f.returns, f.volatility_21d,
           f.parkinson_vol, f.volume_change, f.intraday_range, s.vix, s.treasury_yield, s.covid_trend,
           s.fear_greed_value, s.fear_greed_label, s.fear_greed_numeric, s.twitter_sentiment_mean,
           s.twitter_sentiment_std, s.twitter_positive_pct, s.twitter_negative_pct, s.twitter_tweet_count,
           s.twitter_source, s.polygon_sentiment_mean, s.polygon_positive_pct, s.polygon_negative_pct,
           s.polygon_article_count, s.polygon_sentiment_mean AS news_sentiment_mean,
           s.polygon_positive_pct AS news_positive_pct, s.polygon_negative_pct AS news_negative_pct,
           s.polygon_article_count AS news_count,
           coalesce(nullif(concat_ws(',',
               CASE WHEN f.volatility_21d IS NULL THEN 'volatility_21d' END,
               CASE WHEN f.parkinson_vol IS NULL THEN 'parkinson_vol' END,
               CASE WHEN s.vix IS NULL THEN 'vix' END,
               CASE WHEN s.treasury_yield IS NULL THEN 'treasury_yield' END,
               CASE WHEN s.fear_greed_value IS NULL THEN 'fear_greed_value' END,
               CASE WHEN s.polygon_sentiment_mean IS NULL THEN 'news_sentiment_mean' END,
               CASE WHEN s.twitter_sentiment_mean IS NULL THEN 'twitter_sentiment_mean' END,
               CASE WHEN s.polygon_sentiment_mean IS NULL THEN 'polygon_sentiment_mean' END), ''), 'none')
               AS missing_flags
    FROM features f LEFT JOIN sides s USING (date)
),
filled AS (
    SELECT date, ticker, open, high, low, close, volume, returns, volatility_21d, parkinson_vol, volume_change,
           intraday_range,
           last_value(vix IGNORE NULLS) OVER w AS vix,
           last_value(treasury_yield IGNORE NULLS) OVER w AS treasury_yield,
           last_value(covid_trend IGNORE NULLS) OVER w AS covid_trend,
           last_value(fear_greed_value IGNORE NULLS) OVER w AS fear_greed_value,
           fear_greed_label,
           last_value(fear_greed_numeric IGNORE NULLS) OVER w AS fear_greed_numeric,
           twitter_sentiment_mean, twitter_sentiment_std, twitter_positive_pct, twitter_negative_pct,
           twitter_tweet_count, twitter_source,
           last_value(polygon_sentiment_mean IGNORE NULLS) OVER w AS polygon_sentiment_mean,
           last_value(polygon_positive_pct IGNORE NULLS) OVER w AS polygon_positive_pct,
           last_value(polygon_negative_pct IGNORE NULLS) OVER w AS polygon_negative_pct,
           polygon_article_count,
           last_value(news_sentiment_mean IGNORE NULLS) OVER w AS news_sentiment_mean,
           last_value(news_positive_pct IGNORE NULLS) OVER w AS news_positive_pct,
           last_value(news_negative_pct IGNORE NULLS) OVER w AS news_negative_pct,
           news_count, missing_flags
    FROM panel
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
clean AS (
    SELECT * FROM filled WHERE volatility_21d IS NOT NULL AND parkinson_vol IS NOT NULL
)
