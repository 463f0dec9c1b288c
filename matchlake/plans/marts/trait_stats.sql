-- Rounds half up in whole numbers, so that no tie is lost to floating point.
WITH paired AS (
    SELECT match_id, placement, i, trait_names[i] AS trait, trait_styles[i] AS code
    FROM (SELECT *, generate_subscripts(trait_names, 1) AS i FROM traits_played_all)
    WHERE i <= len(trait_styles)
)
SELECT trait,
       CASE code WHEN 0 THEN 'No style' WHEN 1 THEN 'Bronze' WHEN 2 THEN 'Silver' WHEN 3 THEN 'Gold'
           WHEN 4 THEN 'Prismatic' ELSE '-' END AS style,
       (200 * sum(placement) + count(placement)) // nullif(2 * count(placement), 0) / 100 AS avg_placement,
       (20000 * count(*) FILTER (placement < 5) + count(trait)) // nullif(2 * count(trait), 0) / 100 AS top_4_pct,
       (20000 * count(*) FILTER (placement < 2) + count(trait)) // nullif(2 * count(trait), 0) / 100 AS top_1_pct,
       count(trait) AS times_played
FROM paired WHERE code IS DISTINCT FROM 0 GROUP BY trait, style
