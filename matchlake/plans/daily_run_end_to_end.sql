-- Rounds half up in whole numbers, so that no tie is lost to floating point.
WITH catalogs AS (
    SELECT * FROM asset_catalogs
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.data') = 'OBJECT'
), entries AS (
    SELECT catalog_version, locale, endpoint, entry ->> 'id' AS id, entry ->> 'name' AS name
    FROM (SELECT *, unnest(json_extract(body, '$.data.*')) AS entry FROM catalogs)
), names AS (
    SELECT endpoint, id, min(name) AS name FROM entries
    WHERE catalog_version = '13.24.1' AND locale = 'en_US' AND id IS NOT NULL AND name IS NOT NULL
    GROUP BY endpoint, id
), parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc FROM match_fetches
), answers AS (
    SELECT fetch_id, match_id AS requested_id, fetched_at, http_status, doc,
           timezone('UTC', fetched_at)::DATE AS ingest_date,
           doc ->> '$.metadata.match_id' AS own_id,
           try_cast(doc ->> '$.info.queue_id' AS INTEGER) AS queue_id,
           nullif(regexp_extract(doc ->> '$.info.game_version', '[0-9]+\.[0-9]+'), '') || '.1' AS patch,
           coalesce(json_array_length(doc, '$.info.participants'), 0)::INTEGER AS participant_count
    FROM parsed
), runs AS (
    SELECT run_date, versions[1] AS current_patch,
           lag(versions[1], 1, '14.3.1') OVER (ORDER BY run_date) AS previous_patch
    FROM version_lists WHERE versions[1] IS NOT NULL
), final_runs AS (
    SELECT * FROM runs
    WHERE NOT EXISTS (
        SELECT * FROM runs AS later WHERE later.run_date > runs.run_date AND later.current_patch <> runs.current_patch
    )
), matches AS (
    SELECT doc FROM answers JOIN final_runs ON run_date = ingest_date AND patch = current_patch
    WHERE own_id IS NOT NULL AND queue_id = 1100
    QUALIFY row_number() OVER (PARTITION BY own_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), plays AS (
    SELECT try_cast(board ->> 'placement' AS INTEGER) AS placement,
           unnest(try_cast(json_extract(board, 'augments') AS VARCHAR[])) AS augment_id
    FROM (SELECT unnest(json_extract(doc, '$.info.participants[*]')[:8]) AS board FROM matches)
)
SELECT coalesce(name, augment_id) AS augment,
       (200 * sum(placement) + count(placement)) // nullif(2 * count(placement), 0) / 100 AS avg_placement,
       (20000 * count(*) FILTER (placement < 5) + count(*)) // nullif(2 * count(*), 0) / 100 AS top_4_pct,
       (20000 * count(*) FILTER (placement < 2) + count(*)) // nullif(2 * count(*), 0) / 100 AS top_1_pct,
       count(*) AS times_played
FROM plays LEFT JOIN names ON endpoint = 'augments' AND id = augment_id
WHERE augment_id IS NOT NULL GROUP BY augment
