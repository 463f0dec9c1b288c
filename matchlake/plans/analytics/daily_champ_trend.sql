WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, timezone('UTC', game_datetime)::DATE AS game_date,
               generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
), days AS (
    SELECT game_date, count(*) AS total,
           sum(count(*)) OVER (ORDER BY game_date RANGE INTERVAL 6 DAYS PRECEDING) AS total_7d
    FROM boards WHERE game_date IS NOT NULL GROUP BY game_date
), daily AS (
    SELECT game_date, character_id, count(*) AS plays, sum(placement) AS placement_sum
    FROM (SELECT *, unnest(list_distinct([unit.character_id FOR unit IN units])) AS character_id FROM boards) GROUP BY ALL
)
SELECT game_date, character_id, plays AS boards, 100 * plays / total AS pick_pct, placement_sum / plays AS avg_placement,
       (sum(plays) OVER week)::BIGINT AS boards_7d, 100 * sum(plays) OVER week / total_7d AS pick_pct_7d,
       sum(placement_sum) OVER week / sum(plays) OVER week AS avg_placement_7d
FROM daily JOIN days USING (game_date)
WINDOW week AS (PARTITION BY character_id ORDER BY game_date RANGE INTERVAL 6 DAYS PRECEDING)
