WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, nullif(regexp_extract(game_version, '[0-9]+\.[0-9]+'), '') || '.1' AS patch,
               generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
), plays AS (
    SELECT patch, placement, unnest(list_distinct([unit.character_id FOR unit IN units])) AS character_id
    FROM boards WHERE patch IS NOT NULL
), rated AS (
    SELECT patch, character_id, count(*) AS boards, avg(placement) AS avg_placement,
           (sum(placement)::DOUBLE + any_value(usual) * 100) / (count(*) + 100) AS rated_placement
    FROM plays JOIN (SELECT patch, sum(placement)::DOUBLE / count(*) AS usual FROM plays GROUP BY patch) USING (patch)
    GROUP BY patch, character_id
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY patch ORDER BY rated_placement)::INTEGER AS rank,
           count(*) OVER (PARTITION BY patch) AS roster
    FROM rated
)
SELECT * EXCLUDE (roster), substr('SAABBBBCCD', 10 * (rank - 1) // roster + 1, 1) AS grade
FROM ranked
