WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
), plays AS (
    SELECT DISTINCT match_id, slot, placement, name AS trait_id, num_units
    FROM (SELECT match_id, slot, placement, unnest(traits, max_depth := 2) FROM boards)
    WHERE name IS NOT NULL AND num_units IS NOT NULL
)
SELECT trait_id, num_units, count(*) AS boards, avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct,
       100 * count(*) FILTER (placement < 2) / count(*) AS top_1_pct,
       avg(placement) - lag(avg(placement)) OVER (PARTITION BY trait_id ORDER BY num_units) AS placement_change
FROM plays GROUP BY trait_id, num_units
