SELECT
    sensor_id,
    to_timestamp((floor(epoch(srv_ts) / 10800) - steps_back) * 10800) AS window_start,
    count(*) AS n_readings,
    avg(pm10) AS mean_pm10,
    n_readings >= 12 AND mean_pm10 > 40 AS over_limit
FROM (SELECT *, unnest(range(8)) AS steps_back FROM (${distinct_readings}))
WHERE sensor_id IS NOT NULL AND srv_ts IS NOT NULL AND pm10 >= 0
GROUP BY sensor_id, window_start
