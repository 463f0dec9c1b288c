WITH fielded AS (
    SELECT DISTINCT match_id, placement, unit_name FROM units_played_all
    WHERE placement IS NOT NULL AND unit_name IS NOT NULL
), boards AS (
    SELECT match_id, placement, list(unit_name ORDER BY unit_name) AS champions,
           string_agg(unit_name, '|' ORDER BY unit_name) AS composition
    FROM fielded GROUP BY match_id, placement
), established AS (
    SELECT composition, len(champions) AS size, unnest(champions) AS champion, avg(placement) AS avg_placement
    FROM boards GROUP BY composition, champions HAVING count(*) > 3
)
SELECT a.composition AS composition_a, b.composition AS composition_b,
       count(*) / (max(a.size + b.size) - count(*)) AS similarity,
       max(a.avg_placement) AS avg_placement_a, max(b.avg_placement) AS avg_placement_b
FROM established AS a JOIN established AS b USING (champion)
WHERE a.composition < b.composition GROUP BY composition_a, composition_b HAVING similarity >= 0.75
