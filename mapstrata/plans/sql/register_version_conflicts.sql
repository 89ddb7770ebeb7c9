WITH written AS (
    SELECT 'buildings' AS source_table, identificatie AS id, to_json(t) AS version FROM buildings t
    UNION ALL SELECT 'address_objects', identificatie, to_json(t) FROM address_objects t
    UNION ALL SELECT 'addresses', identificatie, to_json(t) FROM addresses t
    UNION ALL SELECT 'streets', identificatie, to_json(t) FROM streets t
    UNION ALL SELECT 'towns', identificatie, to_json(t) FROM towns t
),
versions AS (
    SELECT source_table, id, regexp_replace(version, '\b(NaN|Infinity)\b|-Infinity\b', 'null', 'g') AS version
    FROM written
),
differences AS (
    SELECT source_table, id, name
    FROM (SELECT *, unnest(json_keys(version)) AS name FROM versions)
    GROUP BY source_table, id, name
    HAVING count(DISTINCT json_extract(version, name)::VARCHAR) > 1
)
SELECT
    source_table,
    id,
    count(*) AS n_rows,
    count(DISTINCT version) AS n_versions,
    (
        SELECT coalesce(string_agg(name, ',' ORDER BY name), '')
        FROM differences d
        WHERE d.source_table = v.source_table AND d.id = v.id
    ) AS differing
FROM versions v
GROUP BY source_table, id
HAVING n_rows > 1
