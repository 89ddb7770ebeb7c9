WITH units AS (
    SELECT identificatie AS unit, min(oppervlakte) FILTER (oppervlakte NOT IN (1, 999999)) AS area
    FROM address_objects
    WHERE objecttype = 'verblijfsobject'
    GROUP BY unit
),
links AS (
    SELECT *, count(*) OVER (PARTITION BY unit) > 1 AS is_shared
    FROM (SELECT DISTINCT identificatie AS unit, gerelateerdpand AS id FROM unit_buildings)
    JOIN units USING (unit)
    WHERE id IN (SELECT identificatie FROM buildings)
),
sizes AS (
    SELECT id, count(*) AS n_units, count(*) FILTER (is_shared) AS n_shared, sum(area)::BIGINT AS floor_area
    FROM links
    GROUP BY id
),
usages AS (
    SELECT id, count(*) AS n_usages, first(gebruiksdoel ORDER BY n DESC, gebruiksdoel) AS main_usage
    FROM (
        SELECT id, gebruiksdoel, count(DISTINCT unit) AS n
        FROM links
        JOIN unit_usages ON identificatie = unit
        WHERE gebruiksdoel IS NOT NULL
        GROUP BY id, gebruiksdoel
    )
    GROUP BY id
)
SELECT
    id,
    coalesce(n_units, 0) AS n_units,
    coalesce(n_shared, 0) AS n_shared,
    floor_area,
    coalesce(n_usages, 0) AS n_usages,
    main_usage
FROM (SELECT DISTINCT identificatie AS id FROM buildings)
LEFT JOIN sizes USING (id)
LEFT JOIN usages USING (id)
