WITH plays AS MATERIALIZED (
    SELECT row_number() OVER () AS play, placement, list_distinct(augments) AS members
    FROM augments_played_all WHERE placement IS NOT NULL AND len(members) > 0
), held AS (
    SELECT *, count(*) OVER (PARTITION BY augment) AS own_plays
    FROM (SELECT play, placement, unnest(members) AS augment FROM plays)
)
SELECT a.augment AS augment_a, b.augment AS augment_b, count(*) AS boards,
       count(*) * (SELECT count(*) FROM plays) / (a.own_plays * b.own_plays) AS lift,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct,
       100 * count(*) FILTER (placement < 2) / count(*) AS top_1_pct
FROM held AS a JOIN held AS b USING (play, placement)
WHERE a.augment < b.augment
GROUP BY a.augment, b.augment, a.own_plays, b.own_plays
HAVING count(*) > 3
