WITH stacked AS (
    SELECT match_id, placement, 'units' AS source FROM units_played_all
    UNION ALL SELECT match_id, placement, 'traits' FROM traits_played_all
    UNION ALL SELECT match_id, placement, 'augments' FROM augments_played_all
), single_units AS (
    SELECT * FROM units_played_all GROUP BY ALL HAVING count(*) = 1
), matches AS (
    SELECT match_id,
           count(*) FILTER (source = 'units') AS unit_rows,
           count(*) FILTER (source = 'traits') AS trait_rows,
           count(*) FILTER (source = 'augments') AS augment_rows,
           count(DISTINCT placement) > least(count(DISTINCT placement) FILTER (source = 'traits'),
                                             count(DISTINCT placement) FILTER (source = 'augments')) AS mismatched
    FROM stacked GROUP BY match_id
), judged AS (
    SELECT *, CASE WHEN 0 IN (unit_rows, trait_rows, augment_rows) THEN 'missing'
                   WHEN trait_rows > 8 OR augment_rows > 8 OR match_id NOT IN (SELECT match_id FROM single_units)
                       THEN 'repeated'
                   WHEN trait_rows < 8 OR augment_rows < 8 THEN 'incomplete'
                   WHEN mismatched THEN 'mismatched' END AS problem
    FROM matches
)
SELECT match_id, problem, unit_rows, trait_rows, augment_rows FROM judged WHERE problem IS NOT NULL
