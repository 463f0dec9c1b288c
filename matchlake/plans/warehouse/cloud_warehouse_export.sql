WITH seats AS (
    SELECT right(file_name, 14) AS day, unnest([participants[i].units FOR i IN range(1, 9)]) AS units
    FROM match_files WHERE regexp_matches(file_name, '-[0-9]{6}\.parquet$')
)
SELECT 'units_played_all' AS target, coalesce(sum(len(units)), 0)::BIGINT AS row_count FROM seats
UNION ALL SELECT 'traits_played_all', count(*) FROM seats
UNION ALL SELECT 'augments_played_all', count(*) FROM seats
UNION ALL SELECT 'unit_rarity', count(DISTINCT (unit.character_id, unit.rarity))
FROM (SELECT unnest(units) AS unit FROM seats WHERE day = (SELECT max(day) FROM seats))
