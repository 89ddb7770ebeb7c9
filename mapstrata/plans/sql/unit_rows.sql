-- Every row of a unit, with a null point if either coordinate is unusable.
SELECT *, ${lon_lat}
FROM (
    SELECT
        *,
        CASE WHEN isfinite(geopunt.x) AND isfinite(geopunt.y) THEN geopunt.x END AS x,
        CASE WHEN isfinite(geopunt.x) AND isfinite(geopunt.y) THEN geopunt.y END AS y
    FROM address_objects
    WHERE objecttype = 'verblijfsobject'
)
