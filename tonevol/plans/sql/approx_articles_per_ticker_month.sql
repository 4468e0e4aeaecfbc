-- Distinct articles per ticker and UTC month over the full history.
WITH pages AS (
    SELECT response_id, request_ticker, fetched_at, json_extract(body, '$.results') AS results
    FROM news_responses
    WHERE http_status = 200 AND json_valid(body)
), items AS (
    SELECT p.response_id, p.request_ticker AS ticker, p.fetched_at, r.idx AS pos,
           json_extract(p.results, '$[' || r.idx || ']') AS a
    FROM pages p, LATERAL (SELECT unnest(range(json_array_length(p.results)::BIGINT)) AS idx) r
    WHERE json_type(p.results) = 'ARRAY'
), typed AS (
    SELECT response_id, ticker, fetched_at, pos,
           json_extract_string(a, '$.id') AS article_id,
           trim(json_extract_string(a, '$.published_utc')) AS pub,
           json_extract_string(a, '$.title') AS title,
           json_extract_string(a, '$.description') AS description
    FROM items
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(pub, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)')
                   THEN TRY_CAST(pub AS TIMESTAMPTZ) END AS ts
    FROM typed
), articles AS (
    SELECT article_id, ticker,
           arg_max(ts, (fetched_at, response_id, -pos)) AS ts,
           arg_max(title, (fetched_at, response_id, -pos)) AS title,
           arg_max(description, (fetched_at, response_id, -pos)) AS description
    FROM parsed
    WHERE ts IS NOT NULL AND article_id IS NOT NULL
    GROUP BY article_id, ticker
), extract AS (
    SELECT article_id, ticker, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
           CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS published_at, title, description,
           coalesce(title, '') || ' ' || coalesce(description, '') AS text
    FROM articles
)
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, count(DISTINCT article_id) AS distinct_articles
FROM extract GROUP BY ticker, month
