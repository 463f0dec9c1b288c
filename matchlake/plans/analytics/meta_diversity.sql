WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, timezone('UTC', game_datetime)::DATE AS game_date,
               generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
), lineups AS (
    SELECT game_date, list_sort(list_distinct([unit.character_id FOR unit IN units])) AS champions
    FROM boards WHERE game_date IS NOT NULL AND len(champions) > 0
), played AS (
    SELECT game_date, count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY game_date) AS share
    FROM lineups GROUP BY game_date, champions
), picks AS (
    SELECT game_date, champion, count(*) / sum(count(*)) OVER (PARTITION BY game_date) AS share
    FROM (SELECT game_date, unnest(champions) AS champion FROM lineups) GROUP BY game_date, champion
), shifts AS (
    SELECT today.game_date, 100 - 100 * sum(least(today.share, coalesce(yesterday.share, 0))) AS pick_shift_pct
    FROM picks AS today
    LEFT JOIN picks AS yesterday ON yesterday.game_date = today.game_date - 1 AND yesterday.champion = today.champion
    WHERE today.game_date - 1 IN (SELECT game_date FROM picks)
    GROUP BY today.game_date
)
SELECT game_date, sum(plays)::BIGINT AS boards, count(*) AS compositions,
       exp(-sum(share * ln(share))) AS effective_compositions, 100 * max(share) AS top_composition_pct, pick_shift_pct
FROM played LEFT JOIN shifts USING (game_date) GROUP BY game_date, pick_shift_pct
