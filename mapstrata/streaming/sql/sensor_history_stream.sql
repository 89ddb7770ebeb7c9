SELECT
    reading_no,
    CASE
        WHEN sensor_id IS NULL THEN 'no_sensor'
        WHEN srv_ts IS NULL THEN 'no_time'
        WHEN least(pm10, pm25) < 0 THEN 'error_code'
        ELSE 'stored'
    END AS outcome,
    sensor_id,
    srv_ts,
    make_timestamp(epoch_us(srv_ts))::DATE AS day,
    fetched_at > srv_ts + INTERVAL 10 MINUTE AS late
FROM (${distinct_readings})
