WITH fielded AS (
    SELECT DISTINCT match_id, placement, unit_name FROM units_played_all
    WHERE placement IS NOT NULL AND unit_name IS NOT NULL
), picked AS (
    SELECT DISTINCT match_id, placement, unnest(augments) AS augment FROM augments_played_all
)
SELECT unit_name,
       row_number() OVER (PARTITION BY unit_name ORDER BY avg(placement), count(*) DESC, augment)::INTEGER AS augment_rank,
       augment, count(*) AS boards, avg(placement) AS avg_placement
FROM fielded JOIN picked USING (match_id, placement)
WHERE augment IS NOT NULL GROUP BY unit_name, augment HAVING count(*) > 3
QUALIFY augment_rank <= 3
