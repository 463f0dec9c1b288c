WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, timezone('UTC', uploaded_at)::DATE AS ingest_date,
               generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
), looked_up AS (
    SELECT DISTINCT match_id, ingest_date, placement,
           EXISTS (
               SELECT 1 FROM units_played_all AS stored
               WHERE stored.match_id = boards.match_id AND stored.placement = boards.placement
           ) AS loaded
    FROM boards WHERE len(units) > 0
)
SELECT match_id, ingest_date, count(*) AS lake_boards, count(*) FILTER (loaded) AS loaded_boards,
       CASE WHEN bool_or(loaded) THEN 'partial' ELSE 'absent' END AS state
FROM looked_up GROUP BY match_id, ingest_date HAVING NOT bool_and(loaded)
