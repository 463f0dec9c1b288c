SELECT match_id, placement, unnest(augments) AS augment FROM augments_played_all
