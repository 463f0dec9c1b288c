WITH paired AS (
    SELECT match_id, placement, i, trait_names[i] AS trait, trait_styles[i] AS code
    FROM (SELECT *, generate_subscripts(trait_names, 1) AS i FROM traits_played_all)
    WHERE i <= len(trait_styles)
), active AS (
    SELECT *, avg(placement) OVER (PARTITION BY trait) AS overall
    FROM (SELECT DISTINCT match_id, placement, trait FROM paired WHERE code >= 1 AND trait IS NOT NULL)
    SEMI JOIN augments_played_all USING (match_id, placement)
), picked AS (
    SELECT DISTINCT match_id, placement, unnest(augments) AS augment FROM augments_played_all
)
SELECT augment, trait, count(*) AS boards,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct,
       max(overall) AS trait_avg_placement
FROM active JOIN picked USING (match_id, placement)
WHERE augment IS NOT NULL GROUP BY augment, trait HAVING count(*) > 3
