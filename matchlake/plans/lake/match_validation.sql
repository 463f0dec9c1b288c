WITH boards AS (
    SELECT file_name, match_id, (generate_subscripts(participants, 1) - 1)::INTEGER AS slot,
           unnest(participants, max_depth := 2)
    FROM match_files
)
SELECT file_name, 'not_ranked' AS rule_name, match_id FROM match_files WHERE queue_id IS DISTINCT FROM 1100
UNION SELECT file_name, 'no_patch', match_id FROM match_files
    WHERE NOT regexp_matches(coalesce(game_version, ''), '[0-9]+\.[0-9]+')
UNION SELECT file_name, 'bad_length', match_id FROM match_files
    WHERE game_length IS NULL OR isnan(game_length) OR game_length <= 0
UNION SELECT file_name, 'lobby_size', match_id FROM match_files WHERE len(participants) IS DISTINCT FROM 8
UNION SELECT file_name, 'bad_placement', match_id FROM boards WHERE coalesce(placement, 0) NOT BETWEEN 1 AND 8
UNION SELECT file_name, 'tied_placement', match_id FROM boards
    GROUP BY ALL HAVING count(placement) > count(DISTINCT placement)
UNION SELECT file_name, 'repeated_player', match_id FROM boards
    GROUP BY ALL HAVING count(puuid) > count(DISTINCT puuid)
UNION SELECT file_name, 'empty_board', match_id FROM boards WHERE coalesce(len(units), 0) = 0
UNION SELECT file_name, 'bad_unit', match_id FROM (SELECT file_name, match_id, unnest(units, max_depth := 2) FROM boards)
    WHERE character_id IS NULL OR rarity IS NULL OR coalesce(tier, 0) NOT BETWEEN 1 AND 3
