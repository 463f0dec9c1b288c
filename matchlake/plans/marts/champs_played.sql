SELECT match_id, placement,
       CASE unit_name WHEN 'Akali' THEN 'K/DA Akali' WHEN 'TrueDamage' THEN 'True Damage Akali'
               ELSE unit_name END AS champ_name,
       unit_tier AS champ_tier, unnest(CASE WHEN len(unit_items) > 0 THEN unit_items ELSE [NULL] END) AS champ_items
FROM units_played_all
