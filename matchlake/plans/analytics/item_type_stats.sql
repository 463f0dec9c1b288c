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
), latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
), equips AS (
    SELECT placement, 'items' AS endpoint, unnest(flatten([u.item_names FOR u IN units])) AS id FROM boards
)
SELECT CASE WHEN name IN ('Aegis of the Legion', 'Zephyr', 'Zeke''s Herald', 'Locket of the Iron Solari',
                          'Shroud of Stillness', 'Obsidian cleaver', 'Chalice of Power', 'Bashee''s Veil',
                          'Virtue of the Martyr', 'Randuin''s Omen', 'Zz''Rot Portal', 'Needlessly Big Gem')
                THEN 'Support Item'
            WHEN starts_with(id || '_', 'AB_Item_') THEN 'Normal Item'
            WHEN starts_with(id || '_', 'AB5_Item_') THEN 'Radiant Item'
            WHEN starts_with(id || '_', 'AB7_Item_') THEN 'Shimmerscale Item'
            WHEN starts_with(id || '_', 'AB4_Item_') OR starts_with(id || '_', 'AB9_Item_') THEN 'Ornn Item'
            WHEN starts_with(id || '_', 'AB10_Item_') THEN 'Emblem'
            ELSE 'Other' END AS item_type,
       count(*) AS equip_count,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct
FROM equips LEFT JOIN names USING (endpoint, id)
WHERE id IS NOT NULL AND coalesce(name, '') NOT IN ('Empty Bag', 'Unstable Concoction') GROUP BY item_type
