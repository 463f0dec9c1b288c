WITH ranked AS (
    SELECT *, nullif(regexp_extract(game_version, '[0-9]+\.[0-9]+'), '') || '.1' AS patch FROM match_files WHERE queue_id = 1100
), newest AS (
    SELECT * FROM ranked
    WHERE patch = (SELECT patch FROM ranked ORDER BY string_split(patch, '.')::HUGEINT[] DESC NULLS LAST, patch DESC LIMIT 1)
), plays AS (
    SELECT DISTINCT patch, match_id, placement, name AS trait_id, style
    FROM (
        SELECT patch, match_id, board.placement, unnest(board.traits, max_depth := 2)
        FROM (SELECT *, unnest(participants) AS board FROM newest)
    )
    WHERE placement IS NOT NULL AND name IS NOT NULL AND style >= 1
)
SELECT trait_id, style, patch, count(*) AS times_played,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct
FROM plays GROUP BY trait_id, style, patch
