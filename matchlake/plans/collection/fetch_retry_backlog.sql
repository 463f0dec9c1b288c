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
)
SELECT requested_id AS match_id, count(*) OVER requests AS attempts,
       min(fetched_at) OVER requests AS first_attempt_at, fetched_at AS last_attempt_at, http_status AS last_status,
       CASE WHEN http_status IN (429, 500) THEN 'retry' WHEN http_status = 403 THEN 'skip' ELSE 'fail' END AS next_action
FROM answers
WHERE requested_id NOT IN (SELECT requested_id FROM answers WHERE own_id IS NOT NULL)
WINDOW requests AS (PARTITION BY requested_id)
QUALIFY row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
