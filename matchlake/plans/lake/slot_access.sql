SELECT file_name, match_id, participants[8].puuid AS puuid, participants[8].placement AS placement FROM match_files
