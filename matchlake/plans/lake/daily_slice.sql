SELECT file_name, DATE '2024-04-01' AS ingest_date, match_id,
       nullif(regexp_extract(game_version, '[0-9]+\.[0-9]+'), '') || '.1' AS patch,
       game_length, coalesce(len(participants), 0)::INTEGER AS participant_count
FROM match_files WHERE ends_with(file_name, '-240401.parquet')
