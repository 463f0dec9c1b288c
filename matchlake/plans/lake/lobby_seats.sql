SELECT file_name, slot::INTEGER AS slot, match_id,
       participants[slot + 1].puuid AS puuid, participants[slot + 1].placement AS placement,
       participants[slot + 1].gold_left AS gold_left, participants[slot + 1].last_round AS last_round
FROM (SELECT *, unnest(range(8)) AS slot FROM match_files)
