WITH paired AS (
    SELECT match_id, placement, i, trait_names[i] AS trait, trait_styles[i] AS code
    FROM (SELECT *, generate_subscripts(trait_names, 1) AS i FROM traits_played_all)
    WHERE i <= len(trait_styles)
)
SELECT match_id, placement, trait,
       CASE code WHEN 0 THEN 'No style' WHEN 1 THEN 'Bronze' WHEN 2 THEN 'Silver' WHEN 3 THEN 'Gold'
           WHEN 4 THEN 'Prismatic' ELSE '-' END AS style,
       CASE WHEN code BETWEEN 0 AND 4 THEN trait || code ELSE trait END AS trait_with_style
FROM paired
