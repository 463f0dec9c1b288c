WITH plays AS MATERIALIZED (
    SELECT row_number() OVER () AS play, placement,
           list_distinct([item FOR item IN unit_items IF item NOT IN ('Empty Bag', 'Unstable Concoction')]) AS members
    FROM units_played_all WHERE placement IS NOT NULL AND len(members) > 0
), held AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS own_plays
    FROM (SELECT play, placement, unnest(members) AS item FROM plays)
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS units,
       count(*) * (SELECT count(*) FROM plays) / (a.own_plays * b.own_plays) AS lift,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct,
       100 * count(*) FILTER (placement < 2) / count(*) AS top_1_pct
FROM held AS a JOIN held AS b USING (play, placement)
WHERE a.item < b.item
GROUP BY a.item, b.item, a.own_plays, b.own_plays
HAVING count(*) > 3
