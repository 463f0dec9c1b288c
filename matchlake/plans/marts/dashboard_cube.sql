WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, game_version,
               generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
), plays AS (
    SELECT DISTINCT match_id, slot, placement, unit.character_id,
           coalesce(nullif(regexp_extract(game_version, '[0-9]+\.[0-9]+'), '') || '.1', 'unknown') AS patch,
           split_part(match_id, '_', 1) AS region_code, coalesce(unit.tier::VARCHAR, 'unknown') AS tier
    FROM (SELECT *, unnest(units) AS unit FROM boards) WHERE unit.character_id IS NOT NULL
)
SELECT character_id, patch, region_code, tier, count(*) AS times_played,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct,
       100 * count(*) FILTER (placement < 2) / count(*) AS top_1_pct
FROM plays GROUP BY character_id, CUBE (patch, region_code, tier)
