WITH parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc FROM match_fetches
), answers AS (
    SELECT fetch_id, match_id AS requested_id, fetched_at, http_status, doc,
           timezone('UTC', fetched_at)::DATE AS ingest_date,
           doc ->> '$.metadata.match_id' AS own_id,
           try_cast(doc ->> '$.info.queue_id' AS INTEGER) AS queue_id,
           nullif(regexp_extract(doc ->> '$.info.game_version', '[0-9]+\.[0-9]+'), '') || '.1' AS patch,
           coalesce(json_array_length(doc, '$.info.participants'), 0)::INTEGER AS participant_count
    FROM parsed
), judged AS (
    SELECT ingest_date, requested_id,
           CASE WHEN http_status IN (429, 500) THEN 'retryable'
                WHEN http_status = 403 THEN 'forbidden'
                WHEN http_status IS DISTINCT FROM 200 THEN 'error'
                WHEN own_id IS NULL THEN 'unreadable'
                WHEN queue_id IS DISTINCT FROM 1100 THEN 'not_ranked'
                WHEN patch IS NULL THEN 'no_patch'
                WHEN patch IS DISTINCT FROM versions[1] THEN 'other_patch'
                ELSE 'kept' END AS outcome
    FROM answers LEFT JOIN version_lists ON run_date = ingest_date
)
SELECT ingest_date AS run_date, outcome, count(*) AS fetches, count(DISTINCT requested_id) AS match_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY ingest_date) AS share_pct
FROM judged GROUP BY ingest_date, outcome
