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
), lookup AS (
    SELECT map_from_entries(list((endpoint || ':' || id, name))) AS name_of FROM names
), latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT match_id, (generate_subscripts(participants, 1) - 1)::INTEGER AS slot,
           unnest(participants, max_depth := 2)
    FROM latest
)
SELECT match_id, slot, placement,
       [coalesce(name_of['augments:' || a], a) FOR a IN augments] AS augments,
       [coalesce(name_of['traits:' || t.name], t.name) FOR t IN traits] AS traits,
       [coalesce(name_of['champs:' || u.character_id], u.character_id) FOR u IN units] AS champions,
       [[coalesce(name_of['items:' || i], i) FOR i IN u.item_names] FOR u IN units] AS items
FROM (SELECT *, (SELECT name_of FROM lookup) AS name_of FROM boards)
