WITH boards AS (
    SELECT match_id, uploaded_at, (generate_subscripts(participants, 1) - 1)::INTEGER AS slot,
           unnest(participants, max_depth := 2)
    FROM match_files
), used AS (
    SELECT match_id, uploaded_at, 'champs' AS endpoint, unnest([u.character_id FOR u IN units]) AS id FROM boards
    UNION ALL SELECT match_id, uploaded_at, 'items', unnest(flatten([u.item_names FOR u IN units])) FROM boards
    UNION ALL SELECT match_id, uploaded_at, 'traits', unnest([t.name FOR t IN traits]) FROM boards
    UNION ALL SELECT match_id, uploaded_at, 'augments', unnest(augments) FROM boards
)
SELECT endpoint, id AS asset_id, count(*) AS uses, regexp_replace(id, '^AB[0-9]*_(Item_)?', '') AS short_id
FROM used WHERE id IS NOT NULL GROUP BY endpoint, id
