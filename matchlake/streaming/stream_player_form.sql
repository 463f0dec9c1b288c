WITH results AS (
    SELECT DISTINCT board.puuid, match_id, game_datetime, board.placement
    FROM (SELECT *, unnest(participants) AS board FROM match_files)
    WHERE board.puuid IS NOT NULL AND board.placement IS NOT NULL AND game_datetime IS NOT NULL
), recent AS (
    SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY game_datetime DESC, match_id DESC, placement) AS age
    FROM results QUALIFY age <= 20
)
SELECT puuid, list(placement ORDER BY age) AS placements, avg(placement) AS avg_placement,
       coalesce(min(age) FILTER (placement >= 5) - 1, count(*))::INTEGER AS top_4_streak,
       max(game_datetime) AS last_played
FROM recent GROUP BY puuid
