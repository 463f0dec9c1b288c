SELECT file_name, match_id,
       [board.puuid FOR board IN participants] AS puuids,
       [board.placement FOR board IN participants] AS placements,
       [[unit.character_id FOR unit IN board.units] FOR board IN participants] AS champions
FROM match_files
