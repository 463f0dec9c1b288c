WITH latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), seats AS (
    SELECT match_id, generate_subscripts(participants, 1) AS slot, unnest(participants) AS seat FROM latest
), traits AS (
    SELECT match_id, slot, seat.placement, unnest(seat.traits) AS trait FROM seats
), boards AS (
    SELECT match_id, placement, trait.name AS main_trait
    FROM traits
    WHERE trait.name IS NOT NULL AND trait.style BETWEEN 1 AND 4
    QUALIFY row_number() OVER (
        PARTITION BY match_id, slot ORDER BY trait.style DESC, trait.num_units DESC NULLS LAST, trait.name
    ) = 1
)
SELECT own.main_trait, other.main_trait AS opponent, count(*) AS meetings,
       count(*) FILTER (own.placement < other.placement) AS wins, 100 * wins / meetings AS win_pct
FROM boards AS own JOIN boards AS other USING (match_id)
WHERE own.placement <> other.placement AND own.main_trait <> other.main_trait
GROUP BY own.main_trait, other.main_trait
