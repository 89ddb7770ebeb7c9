SELECT
    sensor_id,
    to_timestamp(floor(epoch(srv_ts) / 3600) * 3600) AS hour_start,
    count(*) AS n_readings,
    avg(pm10) FILTER (pm10 >= 0) AS mean_pm10,
    max(pm10) FILTER (pm10 >= 0) AS max_pm10,
    avg(pm25) FILTER (pm25 >= 0) AS mean_pm25,
    avg(no2) FILTER (no2 >= 0) AS mean_no2,
    avg(temp) AS mean_temp
FROM (${distinct_readings})
WHERE sensor_id IS NOT NULL AND srv_ts IS NOT NULL
GROUP BY sensor_id, hour_start
