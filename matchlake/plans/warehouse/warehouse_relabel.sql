WITH catalogs AS (
    SELECT * FROM asset_catalogs
    WHERE locale = 'en_US' AND json_type(CASE WHEN json_valid(body) THEN body END, '$.data') = 'OBJECT'
), entries AS (
    SELECT catalog_version, endpoint, entry ->> 'id' AS id, entry ->> 'name' AS name
    FROM (SELECT *, unnest(json_extract(body, '$.data.*')) AS entry FROM catalogs)
), names AS (
    SELECT catalog_version, endpoint, id, min(name) AS name FROM entries WHERE id IS NOT NULL AND name IS NOT NULL
    GROUP BY catalog_version, endpoint, id
), former AS (
    SELECT endpoint, id, name AS stored FROM names WHERE catalog_version = '13.24.1'
), present AS (
    SELECT endpoint, id, name FROM names WHERE catalog_version = '14.10.1'
), meanings AS (
    SELECT * FROM former
    UNION ALL
    SELECT * FROM (SELECT endpoint, id, id AS stored FROM present) ANTI JOIN former USING (endpoint, stored)
), lookup AS (
    SELECT map_from_entries(list((key, name))) AS name_of FROM (
        SELECT endpoint || ':' || stored AS key, min(name) AS name FROM meanings JOIN present USING (endpoint, id)
        GROUP BY key HAVING count(DISTINCT name) = 1
    )
)
SELECT 'units_played_all' AS target, match_id, placement,
       coalesce(name_of['champs:' || unit_name], unit_name) AS unit_name, unit_tier, NULL::INTEGER AS unit_rarity,
       [coalesce(name_of['items:' || i], i) FOR i IN unit_items] AS names, NULL::INTEGER[] AS styles
FROM (SELECT *, (SELECT name_of FROM lookup) AS name_of FROM units_played_all)
UNION ALL BY NAME
SELECT 'traits_played_all' AS target, match_id, placement,
       [coalesce(name_of['traits:' || t], t) FOR t IN trait_names] AS names, trait_styles AS styles
FROM (SELECT *, (SELECT name_of FROM lookup) AS name_of FROM traits_played_all)
UNION ALL BY NAME
SELECT 'augments_played_all' AS target, match_id, placement,
       [coalesce(name_of['augments:' || a], a) FOR a IN augments] AS names
FROM (SELECT *, (SELECT name_of FROM lookup) AS name_of FROM augments_played_all)
UNION ALL BY NAME
SELECT 'unit_rarity' AS target, coalesce(name_of['champs:' || unit_name], unit_name) AS unit_name, unit_rarity
FROM (SELECT *, (SELECT name_of FROM lookup) AS name_of FROM unit_rarity)
