WITH catalogs AS (
    SELECT * FROM asset_catalogs
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.data') = 'OBJECT'
), entries AS (
    SELECT catalog_version, locale, endpoint, entry ->> 'id' AS id, entry ->> 'name' AS name
    FROM (SELECT *, unnest(json_extract(body, '$.data.*')) AS entry FROM catalogs)
), boards AS (
    SELECT unnest(participants, max_depth := 2) FROM match_files
), used AS (
    SELECT 'champs' AS endpoint, unnest([u.character_id FOR u IN units]) AS id FROM boards
    UNION ALL SELECT 'items', unnest(flatten([u.item_names FOR u IN units])) FROM boards
    UNION ALL SELECT 'traits', unnest([t.name FOR t IN traits]) FROM boards
    UNION ALL SELECT 'augments', unnest(augments) FROM boards
)
SELECT entries.*, coalesce(uses, 0) AS uses
FROM entries LEFT JOIN (SELECT endpoint, id, count(*) AS uses FROM used GROUP BY ALL) USING (endpoint, id)
