WITH boards AS (
    SELECT file_name, match_id, (generate_subscripts(participants, 1) - 1)::INTEGER AS slot,
           unnest(participants, max_depth := 2)
    FROM match_files
)
SELECT match_id, placement, character_id AS unit_name, tier AS unit_tier, item_names AS unit_items, rarity
FROM (SELECT match_id, placement, unnest(units, max_depth := 2) FROM boards)
