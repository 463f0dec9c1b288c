-- Rounds half up in whole numbers, so that no tie is lost to floating point.
WITH kept AS (
    SELECT match_id, placement, unit_tier, unit_items,
           CASE unit_name WHEN 'Akali' THEN 'K/DA Akali' WHEN 'TrueDamage' THEN 'True Damage Akali'
               ELSE unit_name END AS champion
    FROM units_played_all
    WHERE coalesce(len(unit_items), 0) = 0 OR len([i FOR i IN unit_items IF i IS DISTINCT FROM 'Empty Bag']) > 0
), costs AS (
    SELECT CASE unit_name WHEN 'Akali' THEN 'K/DA Akali' WHEN 'TrueDamage' THEN 'True Damage Akali'
               ELSE unit_name END AS champion,
           CASE unit_rarity WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN 3 WHEN 6 THEN 5 ELSE unit_rarity END AS cost
    FROM unit_rarity
), costed AS (
    SELECT * FROM (SELECT DISTINCT match_id, placement, champion, unit_tier FROM kept) JOIN costs USING (champion)
), paired AS (
    SELECT match_id, placement, i, trait_names[i] AS trait, trait_styles[i] AS code
    FROM (SELECT *, generate_subscripts(trait_names, 1) AS i FROM traits_played_all)
    WHERE i <= len(trait_styles)
), plays AS (
    SELECT 'champ_stats' AS mart, champion AS name, NULL AS style, cost, placement FROM costed
    UNION ALL SELECT 'augment_stats', unnest(augments), NULL, NULL, placement FROM augments_played_all
    UNION ALL SELECT 'trait_stats', trait,
       CASE code WHEN 0 THEN 'No style' WHEN 1 THEN 'Bronze' WHEN 2 THEN 'Silver' WHEN 3 THEN 'Gold'
           WHEN 4 THEN 'Prismatic' ELSE '-' END, NULL, placement
    FROM paired WHERE code IS DISTINCT FROM 0
)
SELECT mart, name, style, cost,
       (200 * sum(placement) + count(placement)) // nullif(2 * count(placement), 0) / 100 AS avg_placement,
       (20000 * count(*) FILTER (placement < 5) + count(name)) // nullif(2 * count(name), 0) / 100 AS top_4_pct,
       (20000 * count(*) FILTER (placement < 2) + count(name)) // nullif(2 * count(name), 0) / 100 AS top_1_pct,
       count(name) AS times_played
FROM plays GROUP BY mart, name, style, cost
