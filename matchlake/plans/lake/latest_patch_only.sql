WITH ranked AS (
    SELECT *, nullif(regexp_extract(game_version, '[0-9]+\.[0-9]+'), '') || '.1' AS patch FROM match_files WHERE queue_id = 1100
), newest AS (
    SELECT * FROM ranked
    WHERE patch = (SELECT patch FROM ranked ORDER BY string_split(patch, '.')::HUGEINT[] DESC NULLS LAST, patch DESC LIMIT 1)
)
SELECT file_name, match_id, patch, game_datetime FROM newest
