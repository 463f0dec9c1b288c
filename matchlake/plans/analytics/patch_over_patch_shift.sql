WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, nullif(regexp_extract(game_version, '[0-9]+\.[0-9]+'), '') || '.1' AS patch,
               generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
), patches AS (
    SELECT patch, count(*) AS total, lag(patch) OVER (ORDER BY string_split(patch, '.')::HUGEINT[], patch) AS previous_patch
    FROM boards WHERE patch IS NOT NULL GROUP BY patch
), rates AS (
    SELECT patch, character_id, previous_patch, count(*) AS boards, 100 * count(*) / max(total) AS pick_pct,
           avg(placement) AS avg_placement
    FROM (SELECT *, unnest(list_distinct([unit.character_id FOR unit IN units])) AS character_id FROM boards)
    JOIN patches USING (patch) GROUP BY ALL
)
SELECT rates.*,
       CASE WHEN rates.previous_patch IS NOT NULL THEN rates.pick_pct - coalesce(earlier.pick_pct, 0) END AS pick_pct_change,
       rates.avg_placement - earlier.avg_placement AS avg_placement_change
FROM rates LEFT JOIN rates AS earlier ON earlier.patch = rates.previous_patch AND earlier.character_id = rates.character_id
