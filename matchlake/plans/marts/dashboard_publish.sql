WITH entries AS (
    SELECT endpoint, unnest(json_extract(body, '$.data.*')) ->> 'name' AS name FROM asset_catalogs
    WHERE catalog_version = '14.10.1' AND locale = 'en_US' AND endpoint IN ('items', 'champs', 'augments', 'traits')
    AND json_type(CASE WHEN json_valid(body) THEN body END, '$.data') = 'OBJECT'
), traits AS (
    SELECT trait_names[i] AS name, CASE WHEN trait_styles[i] BETWEEN 0 AND 4 THEN trait_styles[i] ELSE 5 END AS style
    FROM (SELECT *, generate_subscripts(trait_names, 1) AS i FROM traits_played_all) WHERE i <= len(trait_styles)
), renamed(unit_name, champion) AS (
    VALUES ('Akali', 'K/DA Akali'), ('TrueDamage', 'True Damage Akali')
), fielded AS (
    SELECT DISTINCT match_id, placement, coalesce(champion, unit_name) AS name, unit_tier
    FROM units_played_all LEFT JOIN renamed USING (unit_name)
    WHERE coalesce(len(unit_items), 0) = 0 OR len([i FOR i IN unit_items IF i IS DISTINCT FROM 'Empty Bag']) > 0
), costs AS (
    SELECT coalesce(champion, unit_name) AS name,
           CASE unit_rarity WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN 3 WHEN 6 THEN 5 ELSE unit_rarity END AS cost
    FROM unit_rarity LEFT JOIN renamed USING (unit_name)
)
SELECT rtrim(endpoint, 's') || '_id_to_name' AS table_name, name, count(*) AS table_rows, NULL::BIGINT AS plays
FROM entries GROUP BY ALL
UNION ALL
SELECT 'augment_stats', name, 1, count(name) FROM (SELECT unnest(augments) AS name FROM augments_played_all) GROUP BY name
UNION ALL
SELECT 'trait_stats', name, count(DISTINCT style), count(name) FROM traits WHERE style <> 0 GROUP BY name
UNION ALL
SELECT 'champ_stats', name, count(DISTINCT [cost]), count(*) FROM fielded JOIN costs USING (name) GROUP BY name
