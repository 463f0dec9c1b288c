WITH plays AS (
    SELECT placement, unnest(augments) AS augment, generate_subscripts(augments, 1)::INTEGER AS pick
    FROM augments_played_all WHERE placement IS NOT NULL
)
SELECT augment, pick, count(*) AS times_played,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY pick) AS pick_share_pct,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct,
       100 * count(*) FILTER (placement < 2) / count(*) AS top_1_pct
FROM plays WHERE augment IS NOT NULL GROUP BY augment, pick
