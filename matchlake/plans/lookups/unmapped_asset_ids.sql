WITH catalogs AS (
    SELECT * FROM asset_catalogs
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.data') = 'OBJECT'
), entries AS (
    SELECT catalog_version, locale, endpoint, entry ->> 'id' AS id, entry ->> 'name' AS name
    FROM (SELECT *, unnest(json_extract(body, '$.data.*')) AS entry FROM catalogs)
), names AS (
    SELECT endpoint, id, min(name) AS name FROM entries
    WHERE catalog_version = '13.24.1' AND locale = 'en_US' AND id IS NOT NULL AND name IS NOT NULL
    GROUP BY endpoint, id
), boards AS (
    SELECT match_id, uploaded_at, (generate_subscripts(participants, 1) - 1)::INTEGER AS slot,
           unnest(participants, max_depth := 2)
    FROM match_files
), used AS (
    SELECT match_id, uploaded_at, 'champs' AS endpoint, unnest([u.character_id FOR u IN units]) AS id FROM boards
    UNION ALL SELECT match_id, uploaded_at, 'items', unnest(flatten([u.item_names FOR u IN units])) FROM boards
    UNION ALL SELECT match_id, uploaded_at, 'traits', unnest([t.name FOR t IN traits]) FROM boards
    UNION ALL SELECT match_id, uploaded_at, 'augments', unnest(augments) FROM boards
)
SELECT endpoint, id AS asset_id, count(*) AS uses, count(DISTINCT match_id) AS match_count, min(uploaded_at) AS first_seen,
       EXISTS (
           SELECT * FROM entries
           WHERE entries.endpoint = used.endpoint AND entries.id = used.id AND locale = 'en_US' AND name IS NOT NULL
       ) AS named_elsewhere
FROM used ANTI JOIN names USING (endpoint, id)
WHERE id IS NOT NULL GROUP BY endpoint, id
