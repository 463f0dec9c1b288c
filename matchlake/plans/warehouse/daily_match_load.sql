WITH seats AS (
    SELECT match_id, right(file_name, 14) AS day, unnest([participants[i] FOR i IN range(1, 9)], max_depth := 2)
    FROM match_files WHERE regexp_matches(file_name, '-[0-9]{6}\.parquet$')
), fielded AS (
    SELECT match_id, day, placement, unnest(units, max_depth := 2) FROM seats
)
SELECT 'units_played_all' AS target, match_id, placement, character_id AS unit_name, tier AS unit_tier,
       NULL::INTEGER AS unit_rarity, item_names AS names, NULL::INTEGER[] AS styles
FROM fielded
UNION ALL BY NAME
SELECT 'traits_played_all' AS target, match_id, placement,
       [t.name FOR t IN traits] AS names, [t.style FOR t IN traits] AS styles
FROM seats
UNION ALL BY NAME
SELECT 'augments_played_all' AS target, match_id, placement, augments AS names FROM seats
UNION ALL BY NAME
SELECT DISTINCT 'unit_rarity' AS target, character_id AS unit_name, rarity AS unit_rarity
FROM fielded WHERE day = (SELECT max(day) FROM seats)
