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
)
SELECT champion, cost, round(avg(unit_tier))::BIGINT AS avg_tier,
       (200 * sum(placement) + count(placement)) // nullif(2 * count(placement), 0) / 100 AS avg_placement,
       (20000 * count(*) FILTER (placement < 5) + count(*)) // nullif(2 * count(*), 0) / 100 AS top_4_pct,
       (20000 * count(*) FILTER (placement < 2) + count(*)) // nullif(2 * count(*), 0) / 100 AS top_1_pct,
       count(*) AS times_played
FROM costed GROUP BY champion, cost
