SELECT layer, id, count(lon) AS n_points, avg(lon) AS lon, avg(lat) AS lat
FROM (
    SELECT unnest(['bag.pc4', 'bag.pc5', 'bag.pc6']) AS layer, unnest([pc4, pc5, pc6]) AS id, lon, lat
    FROM (${postcode_points_table})
)
GROUP BY layer, id
