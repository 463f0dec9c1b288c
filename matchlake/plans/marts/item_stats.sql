-- Rounds half up in whole numbers, so that no tie is lost to floating point.
SELECT item,
       (200 * sum(placement) + count(placement)) // nullif(2 * count(placement), 0) / 100 AS avg_placement,
       (20000 * count(*) FILTER (placement < 5) + count(*)) // nullif(2 * count(*), 0) / 100 AS top_4_pct,
       (20000 * count(*) FILTER (placement < 2) + count(*)) // nullif(2 * count(*), 0) / 100 AS top_1_pct,
       count(*) AS times_played
FROM (SELECT placement, unnest(unit_items) AS item FROM units_played_all)
WHERE item NOT IN ('Empty Bag', 'Unstable Concoction') GROUP BY item
