WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, timezone('UTC', game_datetime)::DATE AS game_date,
               generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
), leagues AS (
    SELECT match_id, slot, coalesce(first(league ORDER BY snapshot_date DESC, league), 'untracked') AS league
    FROM boards
    LEFT JOIN (SELECT * FROM ladder_entries JOIN summoners USING (region_code, summoner_id)) AS entry
        ON entry.puuid = boards.puuid AND snapshot_date BETWEEN game_date - 7 AND game_date
    GROUP BY match_id, slot
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY league) AS total FROM boards JOIN leagues USING (match_id, slot)
)
SELECT league, character_id, count(*) AS boards, 100 * count(*) / max(total) AS pick_pct, avg(placement) AS avg_placement
FROM (SELECT *, unnest(list_distinct([unit.character_id FOR unit IN units])) AS character_id FROM ranked)
GROUP BY league, character_id
