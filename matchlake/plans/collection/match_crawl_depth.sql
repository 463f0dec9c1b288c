WITH RECURSIVE tracked AS (
    SELECT DISTINCT puuid
    FROM (SELECT * FROM ladder_entries QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY region_code))
    JOIN summoners USING (region_code, summoner_id)
    WHERE league IN ('challenger', 'grandmaster')
), seats AS (
    SELECT DISTINCT * FROM (SELECT match_id, unnest(participants).puuid AS puuid FROM match_files)
    WHERE puuid IS NOT NULL
), reached (puuid, hops, nearest_start) USING KEY (puuid) AS (
    SELECT puuid, 0, puuid FROM tracked
    UNION ALL
    SELECT mate.puuid, min(reached.hops) + 1, min(reached.nearest_start)
    FROM reached JOIN seats AS own USING (puuid) JOIN seats AS mate ON mate.match_id = own.match_id
    WHERE mate.puuid NOT IN (SELECT puuid FROM recurring.reached)
    GROUP BY mate.puuid
)
SELECT puuid, hops, nearest_start FROM (SELECT DISTINCT puuid FROM seats) LEFT JOIN reached USING (puuid)
