WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM traits_played_all
), names AS (
    SELECT match_id, placement, row_id, unnest(trait_names) AS trait, generate_subscripts(trait_names, 1) AS i
    FROM numbered
), styles AS (
    SELECT match_id, placement, row_id, unnest(trait_styles) AS style_code, generate_subscripts(trait_styles, 1) AS i
    FROM numbered
)
SELECT trait, style_code, count(*) AS joined_pairs, count(*) FILTER (names.row_id = styles.row_id) AS own_pairs
FROM names JOIN styles USING (match_id, placement, i) GROUP BY trait, style_code
