WITH catalogs AS (
    SELECT * FROM asset_catalogs
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.data') = 'OBJECT'
), entries AS (
    SELECT catalog_version, locale, endpoint, entry ->> 'id' AS id, entry ->> 'name' AS name
    FROM (SELECT *, unnest(json_extract(body, '$.data.*')) AS entry FROM catalogs)
), used AS (
    SELECT unnest(flatten([u.item_names FOR u IN units])) AS id
    FROM (SELECT unnest(participants, max_depth := 2) FROM match_files)
)
SELECT catalog_version, id, name,
       CASE WHEN name IN ('Aegis of the Legion', 'Zephyr', 'Zeke''s Herald', 'Locket of the Iron Solari',
                          'Shroud of Stillness', 'Obsidian cleaver', 'Chalice of Power', 'Bashee''s Veil',
                          'Virtue of the Martyr', 'Randuin''s Omen', 'Zz''Rot Portal', 'Needlessly Big Gem')
                THEN 'Support Item'
            WHEN starts_with(id || '_', 'AB_Item_') THEN 'Normal Item'
            WHEN starts_with(id || '_', 'AB5_Item_') THEN 'Radiant Item'
            WHEN starts_with(id || '_', 'AB7_Item_') THEN 'Shimmerscale Item'
            WHEN starts_with(id || '_', 'AB4_Item_') OR starts_with(id || '_', 'AB9_Item_') THEN 'Ornn Item'
            WHEN starts_with(id || '_', 'AB10_Item_') THEN 'Emblem'
            ELSE 'Other' END AS item_type,
       coalesce(uses, 0) AS uses
FROM entries LEFT JOIN (SELECT id, count(*) AS uses FROM used GROUP BY id) USING (id)
WHERE locale = 'en_US' AND endpoint = 'items'
