WITH played AS (
    SELECT match_id, placement,
           CASE unit_name WHEN 'Akali' THEN 'K/DA Akali' WHEN 'TrueDamage' THEN 'True Damage Akali'
               ELSE unit_name END AS champion
    FROM units_played_all
), costed AS (
    SELECT CASE unit_name WHEN 'Akali' THEN 'K/DA Akali' WHEN 'TrueDamage' THEN 'True Damage Akali'
               ELSE unit_name END AS champion
    FROM unit_rarity
)
SELECT champion, count(*) AS unit_rows, count(DISTINCT (match_id, placement)) AS boards,
       count(DISTINCT match_id) AS match_count
FROM played ANTI JOIN costed USING (champion) GROUP BY champion
