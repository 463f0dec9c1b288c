-- Rounds half up in whole numbers, so that no tie is lost to floating point.
SELECT augment,
       (200 * sum(placement) + count(placement)) // nullif(2 * count(placement), 0) / 100 AS avg_placement,
       (20000 * count(*) FILTER (placement < 5) + count(augment)) // nullif(2 * count(augment), 0) / 100 AS top_4_pct,
       (20000 * count(*) FILTER (placement < 2) + count(augment)) // nullif(2 * count(augment), 0) / 100 AS top_1_pct,
       count(augment) AS times_played
FROM (SELECT placement, unnest(augments) AS augment FROM augments_played_all) GROUP BY augment
