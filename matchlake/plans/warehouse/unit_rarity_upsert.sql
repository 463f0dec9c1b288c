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
), sightings AS (
    SELECT timezone('UTC', uploaded_at)::DATE AS last_seen, unnest(board.units, max_depth := 2)
    FROM (SELECT uploaded_at, unnest(participants) AS board FROM match_files)
), sighted AS (
    SELECT coalesce(name, character_id) AS unit_name, rarity AS unit_rarity, last_seen
    FROM sightings LEFT JOIN names ON endpoint = 'champs' AND id = character_id
    WHERE character_id IS NOT NULL AND rarity IS NOT NULL
    GROUP BY unit_name, rarity, last_seen
    QUALIFY row_number() OVER (PARTITION BY unit_name ORDER BY last_seen DESC, count(*) DESC, rarity) = 1
)
SELECT * FROM sighted
UNION ALL SELECT *, NULL FROM unit_rarity ANTI JOIN sighted USING (unit_name)
