WITH files AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at, file_name) = 1 AS loaded FROM match_files
)
SELECT timezone('UTC', uploaded_at)::DATE AS ingest_date, count(*) AS files_seen, count(*) FILTER (loaded) AS matches_loaded,
       coalesce(sum(list_sum([len(board.units) FOR board IN participants])) FILTER (loaded), 0)::BIGINT AS unit_rows,
       coalesce(sum(len(participants)) FILTER (loaded), 0)::BIGINT AS trait_rows,
       coalesce(sum(len(participants)) FILTER (loaded), 0)::BIGINT AS augment_rows
FROM files GROUP BY ALL
