WITH plays AS (
    SELECT DISTINCT timezone('UTC', game_datetime)::DATE AS game_date, match_id, board.placement,
           unnest(board.augments) AS augment_id
    FROM (SELECT *, unnest(participants) AS board FROM match_files)
)
SELECT game_date, augment_id, count(*) AS times_played,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct
FROM plays WHERE game_date IS NOT NULL AND placement IS NOT NULL AND augment_id IS NOT NULL
GROUP BY game_date, augment_id
