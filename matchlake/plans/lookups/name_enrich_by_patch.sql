WITH catalogs AS (
    SELECT * FROM asset_catalogs
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.data') = 'OBJECT'
), entries AS (
    SELECT catalog_version, locale, endpoint, entry ->> 'id' AS id, entry ->> 'name' AS name
    FROM (SELECT *, unnest(json_extract(body, '$.data.*')) AS entry FROM catalogs)
), latest AS (
    SELECT * FROM match_files
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY uploaded_at DESC, file_name DESC) = 1
), boards AS (
    SELECT nullif(regexp_extract(game_version, '[0-9]+\.[0-9]+'), '') || '.1' AS patch, unnest(participants).units AS units
    FROM latest
), equips AS (
    SELECT patch, id, count(*) AS equip_count
    FROM (SELECT patch, unnest(flatten([u.item_names FOR u IN units])) AS id FROM boards)
    WHERE patch IS NOT NULL AND id IS NOT NULL GROUP BY ALL
), releases AS (
    SELECT locale, catalog_version, try_cast(string_split(catalog_version, '.') AS HUGEINT[]) AS numbers
    FROM catalogs WHERE endpoint = 'items' AND regexp_full_match(catalog_version, '[0-9]+\.[0-9]+\.[0-9]+')
), chosen AS (
    SELECT patch, locale,
           first(catalog_version ORDER BY numbers DESC, catalog_version DESC)
               FILTER (numbers[:2] <= (string_split(patch, '.')::HUGEINT[])[:2]) AS catalog_version
    FROM (SELECT DISTINCT patch FROM equips), releases GROUP BY patch, locale
), names AS (
    SELECT catalog_version, locale, id, min(name) AS name FROM entries WHERE endpoint = 'items' GROUP BY ALL
)
SELECT patch, id AS item_id, locale, catalog_version, coalesce(name, id) AS name, equip_count
FROM equips JOIN chosen USING (patch) LEFT JOIN names USING (catalog_version, locale, id)
