WITH rates AS (
    SELECT augment, count(*) AS n, count(*) FILTER (placement < 5) / count(*) AS p, 1.96::DOUBLE AS z
    FROM (SELECT placement, unnest(augments) AS augment FROM augments_played_all)
    WHERE placement IS NOT NULL AND augment IS NOT NULL GROUP BY augment
), limits AS (
    SELECT *, p + z * z / (2 * n) AS centre, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin FROM rates
)
SELECT augment, n AS times_played, 100 * p AS top_4_pct,
       CASE WHEN p = 0 THEN 0 ELSE 100 * (centre - margin) / (1 + z * z / n) END AS low_pct,
       100 * (centre + margin) / (1 + z * z / n) AS high_pct,
       CASE WHEN low_pct > 50 THEN 'strong' WHEN high_pct < 50 THEN 'weak' ELSE 'unclear' END AS verdict
FROM limits
