WITH kept AS (
    SELECT match_id, placement, unit_tier, unit_items,
           CASE unit_name WHEN 'Akali' THEN 'K/DA Akali' WHEN 'TrueDamage' THEN 'True Damage Akali'
               ELSE unit_name END AS champion
    FROM units_played_all
    WHERE coalesce(len(unit_items), 0) = 0 OR len([i FOR i IN unit_items IF i IS DISTINCT FROM 'Empty Bag']) > 0
), pooled AS (
    SELECT match_id, placement, champion AS name, unit_tier, flatten(list(coalesce(unit_items, []))) AS items
    FROM kept GROUP BY ALL
)
SELECT match_id, placement,
       {'name': name, 'tier': unit_tier, 'items': list_sort([i FOR i IN items IF i <> 'Empty Bag'])} AS champion
FROM pooled
