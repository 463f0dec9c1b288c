WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT * FROM (
        SELECT match_id, nullif(regexp_extract(game_version, '[0-9]+\.[0-9]+'), '') || '.1' AS patch,
               generate_subscripts(participants, 1) AS slot, unnest(participants, max_depth := 2)
        FROM latest
    ) WHERE placement IS NOT NULL
), strongest AS (
    SELECT match_id, slot, first(name ORDER BY style DESC, num_units DESC NULLS LAST, name) AS main_trait
    FROM (SELECT match_id, slot, unnest(traits, max_depth := 2) FROM boards)
    WHERE name IS NOT NULL AND style BETWEEN 1 AND 4 GROUP BY ALL
), carriers AS (
    SELECT match_id, slot,
           first(character_id ORDER BY coalesce(list_count(item_names), 0) DESC, tier DESC NULLS LAST, character_id) AS carry
    FROM (SELECT match_id, slot, unnest(units, max_depth := 2) FROM boards)
    WHERE character_id IS NOT NULL GROUP BY ALL
)
SELECT patch, main_trait, carry, count(*) AS boards,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct,
       100 * count(*) FILTER (placement < 2) / count(*) AS top_1_pct
FROM boards LEFT JOIN strongest USING (match_id, slot) LEFT JOIN carriers USING (match_id, slot)
GROUP BY patch, main_trait, carry
