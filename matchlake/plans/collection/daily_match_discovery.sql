SELECT snapshot_date AS run_date, region_code, match_id, count(DISTINCT puuid) AS tracked_players
FROM ladder_entries
JOIN summoners USING (region_code, summoner_id)
JOIN match_listings USING (puuid)
WHERE league IN ('challenger', 'grandmaster') AND timezone('UTC', started_at)::DATE = snapshot_date - 1
GROUP BY ALL
