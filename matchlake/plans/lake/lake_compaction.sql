-- A folder has one file for every 250,000 documents or part of that.
SELECT nullif(regexp_extract(game_version, '[0-9]+\.[0-9]+'), '') || '.1' AS patch,
       timezone('UTC', uploaded_at)::DATE AS ingest_date, count(*) AS documents, count(DISTINCT match_id) AS match_count,
       coalesce(sum(len(participants)), 0)::BIGINT AS boards,
       coalesce(sum(list_sum([len(board.units) FOR board IN participants])), 0)::BIGINT AS units,
       ceil(count(*) / 250000)::BIGINT AS output_files
FROM match_files GROUP BY ALL
