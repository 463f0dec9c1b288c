WITH boards AS (
    SELECT file_name, match_id, (generate_subscripts(participants, 1) - 1)::INTEGER AS slot,
           unnest(participants, max_depth := 2)
    FROM match_files
)
SELECT file_name, slot, match_id, puuid, placement, gold_left, last_round FROM boards
