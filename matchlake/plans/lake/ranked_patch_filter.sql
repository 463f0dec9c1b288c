WITH ranked AS (
    SELECT *, nullif(regexp_extract(game_version, '[0-9]+\.[0-9]+'), '') || '.1' AS patch FROM match_files WHERE queue_id = 1100
)
SELECT file_name, match_id, run_date, patch, versions[1] AS current_patch
FROM ranked JOIN version_lists ON run_date = timezone('UTC', uploaded_at)::DATE
WHERE string_split(patch, '.')[:2] = string_split(versions[1], '.')[:2]
