WITH boards AS (
    SELECT file_name, match_id, (generate_subscripts(participants, 1) - 1)::INTEGER AS slot,
           unnest(participants, max_depth := 2)
    FROM match_files
)
SELECT file_name, slot,
       [regexp_replace(regexp_replace(u.character_id, '^AB[0-9]*_(Item_)?', ''),
                       '([a-z])([0-9A-Z])|([0-9])([a-z])', '\1\3 \2\4', 'g') FOR u IN units] AS champions,
       [regexp_replace(regexp_replace(a, '^AB[0-9]*_(Item_)?', ''),
                       '([a-z])([0-9A-Z])|([0-9])([a-z])', '\1\3 \2\4', 'g') FOR a IN augments] AS augments,
       [[regexp_replace(regexp_replace(i, '^AB[0-9]*_(Item_)?', ''),
                       '([a-z])([0-9A-Z])|([0-9])([a-z])', '\1\3 \2\4', 'g') FOR i IN u.item_names]
        FOR u IN units] AS items
FROM boards
