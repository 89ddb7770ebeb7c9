WITH stations AS (
    SELECT lon, lat, avg(no2) AS no2
    FROM (${distinct_readings})
    WHERE sensor_id IS NOT NULL AND no2 >= 0 AND lon IS NOT NULL AND lat IS NOT NULL AND NOT (lon = 0 AND lat = 0)
    GROUP BY sensor_id, lon, lat
)
SELECT c.id AS postcode, count(near.no2) AS n_stations, sum(near.no2 * weight) / sum(weight) AS no2
FROM (${postcode_centroid_layers}) c
LEFT JOIN LATERAL (
    SELECT
        s.no2,
        2 * 6371000 * asin(sqrt(
            sin(radians(s.lat - c.lat) / 2) ^ 2
            + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(s.lon - c.lon) / 2) ^ 2
        )) AS distance,
        1 / greatest(distance, 10) ^ 2 AS weight
    FROM stations s
    WHERE distance <= 1000
) near ON true
WHERE c.layer = 'bag.pc6' AND c.lon IS NOT NULL
GROUP BY c.id
