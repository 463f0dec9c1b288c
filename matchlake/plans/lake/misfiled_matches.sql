WITH named AS (
    SELECT file_name, match_id, count(*) OVER (PARTITION BY match_id) - 1 AS other_copies,
           CASE WHEN contains(file_name, '-') THEN array_to_string(string_split(file_name, '-')[:-2], '-')
                ELSE file_name END AS named_match_id
    FROM match_files
)
SELECT file_name, named_match_id, match_id, other_copies,
       named_match_id NOT IN (SELECT match_id FROM match_files) AS needs_refetch
FROM named WHERE named_match_id <> match_id
