WITH names AS (
    SELECT 'champion' AS kind, unit_name AS name FROM units_played_all
    UNION ALL SELECT 'item', unnest(unit_items) FROM units_played_all
    UNION ALL SELECT 'trait', unnest(trait_names) FROM traits_played_all
    UNION ALL SELECT 'augment', unnest(augments) FROM augments_played_all
), counted AS (
    SELECT kind, name, count(*) AS uses FROM names WHERE name IS NOT NULL GROUP BY kind, name
)
SELECT kind, name, uses, first_value(name) OVER same_name AS usual_name, first_value(uses) OVER same_name AS usual_uses
FROM counted
WINDOW same_name AS (PARTITION BY kind, lower(nfc_normalize(trim(name, ' '))) ORDER BY uses DESC, name)
QUALIFY name <> usual_name
