WITH numbered AS (
    SELECT *, row_number() OVER equal_rows AS nth, count(*) OVER equal_rows AS copies
    FROM units_played_all WINDOW equal_rows AS (PARTITION BY match_id, placement, unit_name, unit_tier, unit_items)
)
SELECT match_id, placement, unit_name, unit_tier, unit_items, min(copies) OVER (PARTITION BY match_id) AS loads
FROM numbered QUALIFY (nth - 1) * loads < copies
