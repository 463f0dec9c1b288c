WITH faults AS (
    SELECT 'units_played_all' AS table_name, match_id, [
        CASE WHEN coalesce(placement, 0) NOT BETWEEN 1 AND 8 THEN 'bad_placement' END,
        CASE WHEN unit_name IS NULL THEN 'missing_name' END,
        CASE WHEN regexp_matches(unit_name, '^AB[0-9]*_') THEN 'raw_id' END,
        CASE WHEN coalesce(unit_tier, 0) NOT BETWEEN 1 AND 3 THEN 'bad_tier' END,
        CASE WHEN len(unit_items) > 3 THEN 'too_many_items' END
    ] AS broken
    FROM units_played_all
    UNION ALL
    SELECT 'traits_played_all', match_id, [
        CASE WHEN coalesce(placement, 0) NOT BETWEEN 1 AND 8 THEN 'bad_placement' END,
        CASE WHEN list_count(trait_names) < len(trait_names) THEN 'missing_name' END,
        CASE WHEN len(list_filter(trait_styles, lambda s: s BETWEEN 0 AND 4)) < len(trait_styles) THEN 'bad_style' END,
        CASE WHEN coalesce(len(trait_names), 0) <> coalesce(len(trait_styles), 0) THEN 'unequal_lists' END
    ]
    FROM traits_played_all
    UNION ALL
    SELECT 'augments_played_all', match_id, [
        CASE WHEN coalesce(placement, 0) NOT BETWEEN 1 AND 8 THEN 'bad_placement' END,
        CASE WHEN list_count(augments) < len(augments) THEN 'missing_name' END,
        CASE WHEN list_unique(augments) < list_count(augments) THEN 'repeated_augment' END,
        CASE WHEN len(augments) > 3 THEN 'too_many_augments' END
    ]
    FROM augments_played_all
), rules AS (
    SELECT table_name, unnest(['bad_placement', 'missing_name'] || own) AS rule_name
    FROM (VALUES
        ('units_played_all', ['raw_id', 'bad_tier', 'too_many_items']),
        ('traits_played_all', ['bad_style', 'unequal_lists']),
        ('augments_played_all', ['repeated_augment', 'too_many_augments'])
    ) AS listed(table_name, own)
)
SELECT table_name, rule_name,
       count(*) FILTER (list_contains(broken, rule_name)) AS broken_rows,
       100 * broken_rows / nullif(count(broken), 0) AS broken_pct,
       min(match_id) FILTER (list_contains(broken, rule_name)) AS example_match
FROM rules LEFT JOIN faults USING (table_name)
GROUP BY table_name, rule_name
