WITH RECURSIVE fielded AS (
    SELECT DISTINCT match_id, placement, unit_name FROM units_played_all
    WHERE placement IS NOT NULL AND unit_name IS NOT NULL
), boards AS (
    SELECT match_id, placement, list(unit_name ORDER BY unit_name) AS champions,
           string_agg(unit_name, '|' ORDER BY unit_name) AS composition
    FROM fielded GROUP BY match_id, placement
), played AS (
    SELECT champions, count(*) AS plays, sum(placement) AS placement_sum FROM boards GROUP BY champions
), frequent (members, holders, avg_placement) AS (
    SELECT []::VARCHAR[], 0::BIGINT, 0::DOUBLE
    UNION ALL
    SELECT list_append(members, champion), sum(plays), sum(placement_sum) / sum(plays)
    FROM (SELECT *, unnest(champions) AS champion FROM frequent JOIN played ON list_has_all(champions, members))
    WHERE len(members) = 0 OR champion > members[-1]
    GROUP BY members, champion
    HAVING sum(plays) > 3 AND 100 * sum(plays) >= 3 * (SELECT count(*) FROM boards)
)
SELECT array_to_string(members, '|') AS champ_set, len(members)::INTEGER AS champ_count, holders AS boards, avg_placement,
       NOT EXISTS (
           SELECT * FROM frequent AS larger
           WHERE len(larger.members) = len(frequent.members) + 1 AND list_has_all(larger.members, frequent.members)
       ) AS is_maximal
FROM frequent WHERE len(members) > 1
