SELECT file_name, match_id, game_version, nullif(regexp_extract(game_version, '[0-9]+\.[0-9]+'), '') || '.1' AS patch
FROM match_files
