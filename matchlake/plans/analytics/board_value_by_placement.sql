WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, nullif(regexp_extract(game_version, '[0-9]+\.[0-9]+'), '') || '.1' AS patch,
               generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
), valued AS (
    SELECT patch, placement,
           coalesce(list_sum([CASE u.rarity WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN 3 WHEN 6 THEN 5 ELSE u.rarity END
                              * CASE u.tier WHEN 1 THEN 1 WHEN 2 THEN 3 WHEN 3 THEN 9 END FOR u IN units]), 0) AS gold
    FROM boards
)
SELECT patch, placement, count(*) AS boards, avg(gold) AS avg_value,
       list(gold ORDER BY gold)[(count(*) + 1) // 2]::BIGINT AS median_value,
       list(gold ORDER BY gold)[(9 * count(*) + 9) // 10]::BIGINT AS p90_value
FROM valued GROUP BY patch, placement
