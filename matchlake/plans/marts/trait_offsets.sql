WITH paired AS (
    SELECT match_id, placement, i, trait_names[i] AS trait, trait_styles[i] AS code
    FROM (SELECT *, generate_subscripts(trait_names, 1) AS i FROM traits_played_all)
    WHERE i <= len(trait_styles)
)
SELECT match_id, placement, (i - 1)::INTEGER AS position, trait, code AS style_code FROM paired
