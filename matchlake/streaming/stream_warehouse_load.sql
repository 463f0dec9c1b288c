WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT match_id, (generate_subscripts(participants, 1) - 1)::INTEGER AS slot,
           unnest(participants, max_depth := 2)
    FROM latest
)
SELECT match_id, slot, (i - 1)::INTEGER AS unit_position, placement,
       character_id AS unit_name, tier AS unit_tier, item_names AS unit_items
FROM (SELECT match_id, slot, placement, generate_subscripts(units, 1) AS i, unnest(units, max_depth := 2) FROM boards)
