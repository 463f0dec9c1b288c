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
SELECT fetch_id, own_id AS match_id,
       timezone('UTC', epoch_ms(try_cast(doc ->> '$.info.game_datetime' AS BIGINT))) AS game_datetime,
       try_cast(doc ->> '$.info.game_length' AS DOUBLE) AS game_length,
       doc ->> '$.info.game_version' AS game_version, queue_id, participant_count
FROM answers WHERE own_id IS NOT NULL
