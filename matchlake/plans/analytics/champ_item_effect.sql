WITH complete AS (
    SELECT * FROM units_played_all WHERE unit_name IS NOT NULL AND unit_tier IS NOT NULL AND placement IS NOT NULL
), compared AS (
    SELECT unit_name, unit_tier, item, placement, coalesce(list_contains(unit_items, item), false) AS holds
    FROM (SELECT DISTINCT unit_name, unit_tier, unnest(unit_items) AS item FROM complete)
    JOIN complete USING (unit_name, unit_tier)
    WHERE item NOT IN ('Empty Bag', 'Unstable Concoction')
)
SELECT unit_name, unit_tier, item, count(*) FILTER (holds) AS units_with, count(*) FILTER (NOT holds) AS units_without,
       avg(placement) FILTER (holds) AS avg_with, avg(placement) FILTER (NOT holds) AS avg_without,
       avg_with - avg_without AS placement_delta
FROM compared GROUP BY unit_name, unit_tier, item HAVING units_with > 3
