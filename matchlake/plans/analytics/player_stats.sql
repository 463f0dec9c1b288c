WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, game_datetime,
               generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
), favourites AS (
    SELECT puuid, champion, count(*) AS fielded
    FROM (SELECT puuid, unnest(list_distinct([unit.character_id FOR unit IN units])) AS champion FROM boards)
    GROUP BY puuid, champion
    QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY fielded DESC, champion) = 1
)
SELECT puuid, count(*) AS boards,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct,
       100 * count(*) FILTER (placement < 2) / count(*) AS top_1_pct,
       max(game_datetime) AS last_played, max(champion) AS favourite_champ, coalesce(max(fielded), 0) AS favourite_boards
FROM boards LEFT JOIN favourites USING (puuid) WHERE puuid IS NOT NULL GROUP BY puuid
