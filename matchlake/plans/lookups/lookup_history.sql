WITH catalogs AS (
    SELECT * FROM asset_catalogs
    WHERE json_type(CASE WHEN json_valid(body) THEN body END, '$.data') = 'OBJECT'
), entries AS (
    SELECT catalog_version, locale, endpoint, entry ->> 'id' AS id, entry ->> 'name' AS name
    FROM (SELECT *, unnest(json_extract(body, '$.data.*')) AS entry FROM catalogs)
), releases AS (
    SELECT locale, endpoint, catalog_version, row_number() OVER in_order AS ordinal,
           lead(catalog_version) OVER in_order AS next_version
    FROM catalogs WHERE regexp_full_match(catalog_version, '[0-9]+\.[0-9]+\.[0-9]+')
    WINDOW in_order AS (PARTITION BY locale, endpoint ORDER BY string_split(catalog_version, '.')::HUGEINT[], catalog_version)
), names AS (
    SELECT releases.*, id, min(name) AS name
    FROM entries JOIN releases USING (locale, endpoint, catalog_version) WHERE id IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, lag(ordinal) OVER life IS DISTINCT FROM ordinal - 1 OR lag(name) OVER life IS DISTINCT FROM name AS opens
    FROM names WINDOW life AS (PARTITION BY locale, endpoint, id ORDER BY ordinal)
)
SELECT locale, endpoint, id, first(catalog_version ORDER BY ordinal) AS valid_from,
       last(next_version ORDER BY ordinal) AS valid_to, name
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY locale, endpoint, id ORDER BY ordinal) AS span FROM marked)
GROUP BY locale, endpoint, id, name, span
