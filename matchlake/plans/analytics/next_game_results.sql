WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, game_datetime,
               generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
), games AS (
    SELECT * FROM boards WHERE puuid IS NOT NULL AND game_datetime IS NOT NULL
), starts AS (
    SELECT puuid, game_datetime, first(placement ORDER BY match_id, placement) AS placement FROM games GROUP BY ALL
), followed AS (
    SELECT games.placement,
           CASE WHEN starts.game_datetime <= games.game_datetime + INTERVAL 24 HOUR THEN starts.placement END AS after
    FROM games ASOF LEFT JOIN starts ON games.puuid = starts.puuid AND games.game_datetime < starts.game_datetime
)
SELECT placement, count(*) AS games, count(after) AS next_games, 100 * count(after) / count(*) AS return_pct,
       avg(after) AS next_avg_placement, 100 * count(*) FILTER (after < 5) / nullif(count(after), 0) AS next_top_4_pct
FROM followed GROUP BY placement
