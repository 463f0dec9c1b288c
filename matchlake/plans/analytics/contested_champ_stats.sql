WITH fielded AS (
    SELECT DISTINCT match_id, placement, unit_name FROM units_played_all
    WHERE placement IS NOT NULL AND unit_name IS NOT NULL
)
SELECT unit_name, rivals, count(*) AS boards,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct,
       100 * count(*) FILTER (placement < 2) / count(*) AS top_1_pct
FROM (SELECT *, (count(*) OVER (PARTITION BY match_id, unit_name) - 1)::INTEGER AS rivals FROM fielded)
GROUP BY unit_name, rivals
