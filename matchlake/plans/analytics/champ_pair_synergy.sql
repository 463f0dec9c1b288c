WITH fielded AS (
    SELECT DISTINCT match_id, placement, unit_name FROM units_played_all
    WHERE placement IS NOT NULL AND unit_name IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY unit_name) AS own_boards FROM fielded
)
SELECT a.unit_name AS champ_a, b.unit_name AS champ_b, count(*) AS boards,
       count(*) * (SELECT count(DISTINCT (match_id, placement)) FROM fielded) / max(a.own_boards * b.own_boards) AS lift,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct,
       100 * count(*) FILTER (placement < 2) / count(*) AS top_1_pct
FROM counted AS a JOIN counted AS b USING (match_id, placement)
WHERE a.unit_name < b.unit_name GROUP BY champ_a, champ_b
