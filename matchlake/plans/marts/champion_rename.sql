SELECT unit_name,
       CASE unit_name WHEN 'Akali' THEN 'K/DA Akali' WHEN 'TrueDamage' THEN 'True Damage Akali'
               ELSE unit_name END AS champion,
       count(*) AS unit_rows
FROM units_played_all GROUP BY unit_name
