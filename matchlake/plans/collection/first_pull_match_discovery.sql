WITH tracked AS (
    SELECT DISTINCT puuid
    FROM (SELECT * FROM ladder_entries QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY region_code))
    JOIN summoners USING (region_code, summoner_id)
    WHERE league IN ('challenger', 'grandmaster')
), recent AS (
    SELECT puuid, match_id, max(started_at) AS played_at
    FROM match_listings JOIN tracked USING (puuid)
    WHERE started_at IS NOT NULL
    GROUP BY puuid, match_id
    QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY played_at DESC, match_id DESC) <= 20
)
SELECT match_id, max(played_at) AS started_at, count(*) AS tracked_players FROM recent GROUP BY match_id
