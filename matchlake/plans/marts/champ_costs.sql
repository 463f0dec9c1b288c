SELECT CASE unit_name WHEN 'Akali' THEN 'K/DA Akali' WHEN 'TrueDamage' THEN 'True Damage Akali'
               ELSE unit_name END AS champ_name,
       CASE unit_rarity WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN 3 WHEN 6 THEN 5 ELSE unit_rarity END AS champ_cost
FROM unit_rarity
