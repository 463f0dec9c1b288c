WITH leagues AS (
    SELECT region_code, summoner_id, snapshot_date, min(league) AS new_league FROM ladder_entries GROUP BY ALL
), timeline AS (
    SELECT *, lag(new_league) OVER (PARTITION BY region_code, summoner_id ORDER BY snapshot_date) AS old_league
    FROM (SELECT DISTINCT region_code, summoner_id FROM leagues)
    JOIN (SELECT DISTINCT region_code, snapshot_date FROM leagues) USING (region_code)
    LEFT JOIN leagues USING (region_code, summoner_id, snapshot_date)
)
SELECT region_code, summoner_id, snapshot_date, old_league, new_league,
       CASE WHEN old_league IS NULL THEN 'entered' WHEN new_league IS NULL THEN 'left'
            WHEN new_league < old_league THEN 'promoted' ELSE 'demoted' END AS change_type
FROM timeline WHERE old_league IS DISTINCT FROM new_league
