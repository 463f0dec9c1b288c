WITH boards AS (
    SELECT file_name, match_id, (generate_subscripts(participants, 1) - 1)::INTEGER AS slot,
           unnest(participants, max_depth := 2)
    FROM match_files
)
SELECT file_name, slot, match_id, puuid, placement, augments,
       [t.name FOR t IN traits] AS trait_names, [t.style FOR t IN traits] AS trait_styles,
       [u.character_id FOR u IN units] AS unit_names, [u.rarity FOR u IN units] AS unit_rarities,
       [u.tier FOR u IN units] AS unit_tiers, [u.item_names FOR u IN units] AS unit_items
FROM boards
