SELECT DISTINCT unit.character_id AS unit_name, unit.rarity AS unit_rarity
FROM (SELECT unnest(board.units) AS unit FROM (SELECT unnest(participants) AS board FROM match_files))
