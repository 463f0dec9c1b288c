WITH files AS (
    SELECT *, coalesce(list_sum([len(p.units) FOR p IN participants]), 0)::INTEGER AS units,
           (game_datetime, game_length, game_version, queue_id, participants) AS content
    FROM match_files
)
SELECT match_id, count(*) AS copies, count(DISTINCT content) AS contents,
       last(file_name ORDER BY uploaded_at, file_name) AS latest_file,
       last(units ORDER BY uploaded_at, file_name) AS latest_units,
       last(file_name ORDER BY units, uploaded_at, file_name) AS fullest_file, max(units) AS fullest_units
FROM files GROUP BY match_id HAVING contents > 1
