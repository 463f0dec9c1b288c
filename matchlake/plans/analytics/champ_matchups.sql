WITH fielded AS (
    SELECT DISTINCT match_id, placement, unit_name FROM units_played_all
    WHERE placement IS NOT NULL AND unit_name IS NOT NULL
)
SELECT own.unit_name, other.unit_name AS opponent, count(*) AS meetings,
       count(*) FILTER (own.placement < other.placement) AS wins, 100 * wins / meetings AS win_pct
FROM fielded AS own JOIN fielded AS other USING (match_id)
WHERE own.placement <> other.placement AND own.unit_name <> other.unit_name
GROUP BY own.unit_name, other.unit_name
