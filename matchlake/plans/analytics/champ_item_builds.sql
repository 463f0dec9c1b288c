WITH equipped AS (
    SELECT unit_name, placement, list_sort([i FOR i IN unit_items IF i NOT IN ('Empty Bag', 'Unstable Concoction')]) AS items
    FROM units_played_all WHERE unit_name IS NOT NULL AND placement IS NOT NULL
)
SELECT unit_name, array_to_string(items, '|') AS build,
       dense_rank() OVER (PARTITION BY unit_name ORDER BY count(*) DESC)::INTEGER AS build_rank, count(*) AS times_built,
       avg(placement) AS avg_placement,
       100 * count(*) FILTER (placement < 5) / count(*) AS top_4_pct,
       100 * count(*) FILTER (placement < 2) / count(*) AS top_1_pct
FROM equipped WHERE len(items) = 3 GROUP BY unit_name, build
QUALIFY build_rank <= 3 AND times_built > 3
