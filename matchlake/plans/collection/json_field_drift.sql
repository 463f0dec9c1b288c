WITH documents AS (
    SELECT fetch_id, json_keys(doc, '$.info') AS keys, json_extract(doc, '$.info.*') AS members
    FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc FROM match_fetches)
    WHERE json_type(doc, '$.info') = 'OBJECT'
), fields AS (
    SELECT fetch_id, field_name, member,
           CASE json_type(member) WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
               WHEN 'DOUBLE' THEN 'decimal' WHEN 'VARCHAR' THEN 'string'
               ELSE coalesce(lower(json_type(member)), 'null') END AS kind
    FROM (
        SELECT fetch_id, unnest(keys) AS field_name, unnest(members) AS member, generate_subscripts(keys, 1) AS i
        FROM documents
    )
    QUALIFY i = max(i) OVER (PARTITION BY fetch_id, field_name)
), patches AS (
    SELECT fetch_id, nullif(regexp_extract(member ->> '$', '[0-9]+\.[0-9]+'), '') || '.1' AS patch,
           count(*) OVER (PARTITION BY patch) AS total
    FROM documents LEFT JOIN (SELECT * FROM fields WHERE field_name = 'game_version') USING (fetch_id)
), drift AS (
    SELECT field_name, count(DISTINCT nullif(kind, 'null')) > 1 AS drifts FROM fields GROUP BY field_name
)
SELECT patch, field_name, kind AS json_type, count(*) AS documents, 100 * count(*) / max(total) AS share_pct, drifts
FROM fields JOIN patches USING (fetch_id) JOIN drift USING (field_name)
GROUP BY ALL
