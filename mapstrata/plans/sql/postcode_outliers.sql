WITH units AS (${unit_rows}),
points AS (SELECT DISTINCT ON (identificatie) identificatie AS id, x, y FROM units WHERE x IS NOT NULL ORDER BY x, y),
members AS (
    SELECT DISTINCT postcode, units.identificatie AS id
    FROM units
    JOIN addresses ON addresses.identificatie = hoofdadres
    WHERE NOT regexp_full_match(postcode, '[[:space:]]*')
)
SELECT
    postcode,
    id,
    count(*) OVER area AS n_units,
    sqrt((x - median(x) OVER area) ^ 2 + (y - median(y) OVER area) ^ 2) AS distance_m
FROM members
JOIN points USING (id)
WINDOW area AS (PARTITION BY postcode)
QUALIFY n_units >= 5 AND distance_m > 500
