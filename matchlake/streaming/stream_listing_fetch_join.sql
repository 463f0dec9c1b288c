SELECT puuid, listing.match_id, listed_at, fetch_id, fetched_at, fetch_id IS NOT NULL AS on_time
FROM (SELECT DISTINCT puuid, match_id, listed_at FROM match_listings) AS listing
LEFT JOIN (SELECT * FROM match_fetches WHERE http_status = 200) AS answer
    ON answer.match_id = listing.match_id AND fetched_at BETWEEN listed_at AND listed_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY puuid, listing.match_id, listed_at ORDER BY fetched_at, fetch_id) = 1
