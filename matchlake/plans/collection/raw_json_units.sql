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
), boards AS (
    SELECT fetch_id, own_id, queue_id, patch, unnest(seats) AS board, generate_subscripts(seats, 1) AS seat
    FROM (SELECT *, json_extract(doc, '$.info.participants[*]') AS seats FROM answers WHERE own_id IS NOT NULL)
), units AS (
    SELECT *, unnest(members) AS unit, generate_subscripts(members, 1) AS i
    FROM (SELECT *, json_extract(board, '$.units[*]') AS members FROM boards)
)
SELECT fetch_id, (seat - 1)::INTEGER AS slot, (i - 1)::INTEGER AS unit_position, own_id AS match_id, queue_id, patch,
       try_cast(board ->> 'placement' AS INTEGER) AS placement, unit ->> 'character_id' AS character_id,
       try_cast(unit ->> 'rarity' AS INTEGER) AS rarity, try_cast(unit ->> 'tier' AS INTEGER) AS tier,
       try_cast(json_extract(unit, 'itemNames') AS VARCHAR[]) AS item_names
FROM units
