-- Rounds half up in whole numbers, so that no tie is lost to floating point.
WITH equips AS (
    SELECT placement, unnest(unit_items) AS item,
           CASE unit_name WHEN 'Akali' THEN 'K/DA Akali' WHEN 'TrueDamage' THEN 'True Damage Akali'
               ELSE unit_name END AS champion
    FROM units_played_all
)
SELECT champion, item, count(*) AS equip_count,
       (200 * sum(placement) + count(placement)) // nullif(2 * count(placement), 0) / 100 AS avg_placement
FROM equips WHERE item NOT IN ('Empty Bag', 'Unstable Concoction')
GROUP BY champion, item
QUALIFY dense_rank() OVER (PARTITION BY champion ORDER BY count(*) DESC) <= 3 AND count(*) > 3
