-- One validated market-mood entry per day: latest fetch, then first in payload order.
WITH fetches AS (
    SELECT fetched_at, json_extract(body, '$.data') AS data
    FROM fear_greed_feed
    WHERE http_status = 200 AND json_valid(body)
), entries AS (
    SELECT fetched_at, e.idx AS pos, e.entry
    FROM fetches,
         LATERAL (SELECT unnest(range(json_array_length(data)::BIGINT)) AS idx) r,
         LATERAL (SELECT r.idx AS idx, json_extract(data, '$[' || r.idx || ']') AS entry) e
    WHERE json_type(data) = 'ARRAY'
), typed AS (
    SELECT fetched_at, pos,
           trim(json_extract_string(entry, '$.value')) AS value,
           json_extract_string(entry, '$.value_classification') AS label,
           trim(json_extract_string(entry, '$.timestamp')) AS ts
    FROM entries
), valid AS (
    SELECT fetched_at, pos, CAST(value AS INTEGER) AS v, label,
           CAST(to_timestamp(CAST(ts AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS date
    FROM typed
    WHERE regexp_full_match(value, '[+-]?[0-9]+') AND regexp_full_match(ts, '[+-]?[0-9]+')
      AND label IS NOT NULL
), picked AS (
    SELECT date, arg_max(v, (fetched_at, -pos)) AS v, arg_max(label, (fetched_at, -pos)) AS label
    FROM valid
    WHERE date >= DATE '2020-01-01' AND date < DATE '2026-01-01'
    GROUP BY date
)
SELECT date, v AS fear_greed_value, lower(label) AS fear_greed_label,
       CASE WHEN v <= 25 THEN -1.0 WHEN v <= 45 THEN -0.5 WHEN v <= 55 THEN 0.0
            WHEN v <= 75 THEN 0.5 ELSE 1.0 END AS fear_greed_numeric
FROM picked
