WITH fielded AS (
    SELECT DISTINCT match_id, placement, unit_name FROM units_played_all
    WHERE placement IS NOT NULL AND unit_name IS NOT NULL
), boards AS (
    SELECT match_id, placement, list(unit_name ORDER BY unit_name) AS champions,
           string_agg(unit_name, '|' ORDER BY unit_name) AS composition
    FROM fielded GROUP BY match_id, placement
)
SELECT composition, max(len(champions))::INTEGER AS champ_count, count(*) AS boards,
       100 * count(*) / (SELECT count(*) FROM boards) AS pick_pct,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct,
       100 * count(*) FILTER (placement < 2) / count(*) AS top_1_pct
FROM boards GROUP BY composition HAVING count(*) > 3
