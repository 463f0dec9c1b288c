WITH backfilled AS (
    SELECT * FROM match_files WHERE uploaded_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at, file_name) = 1
), loaded AS (
    SELECT * FROM backfilled
    UNION ALL
    SELECT * REPLACE ([participants[i] FOR i IN range(1, 9)] AS participants) FROM match_files
    WHERE uploaded_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND regexp_matches(file_name, '-[0-9]{6}\.parquet$')
), latest AS (
    SELECT * FROM match_files_later
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), replacing AS (
    SELECT * FROM latest WHERE NOT EXISTS (
        SELECT 1 FROM loaded WHERE loaded.match_id = latest.match_id
        AND (loaded.uploaded_at, loaded.file_name) > (latest.uploaded_at, latest.file_name)
    )
), held AS (
    SELECT * FROM replacing UNION ALL SELECT * FROM loaded ANTI JOIN replacing USING (match_id)
), boards AS (
    SELECT match_id, unnest(participants, max_depth := 2) FROM held
)
SELECT 'units_played_all' AS target, match_id, placement, character_id AS unit_name, tier AS unit_tier,
       item_names AS names, NULL::INTEGER[] AS styles
FROM (SELECT match_id, placement, unnest(units, max_depth := 2) FROM boards)
UNION ALL BY NAME
SELECT 'traits_played_all' AS target, match_id, placement,
       [t.name FOR t IN traits] AS names, [t.style FOR t IN traits] AS styles
FROM boards
UNION ALL BY NAME
SELECT 'augments_played_all' AS target, match_id, placement, augments AS names FROM boards
