WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, nullif(regexp_extract(game_version, '[0-9]+\.[0-9]+'), '') || '.1' AS patch,
               generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
)
SELECT patch, augment_id, count(*) AS times_played, sum(placement)::BIGINT AS placement_sum,
       count(*) FILTER (placement < 5) AS top_4, count(*) FILTER (placement < 2) AS top_1
FROM (SELECT patch, placement, unnest(augments) AS augment_id FROM boards)
WHERE augment_id IS NOT NULL GROUP BY patch, augment_id
