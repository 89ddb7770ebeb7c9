-- Each reading once, with null for NaN and infinite values.
SELECT DISTINCT ON (reading_no)
    reading_no,
    sensor_id,
    srv_ts,
    fetched_at,
    CASE WHEN isfinite(temp) THEN temp END AS temp,
    CASE WHEN isfinite(pm10) THEN pm10 END AS pm10,
    CASE WHEN isfinite(pm25) THEN pm25 END AS pm25,
    CASE WHEN isfinite(no2) THEN no2 END AS no2,
    CASE WHEN isfinite(lon) THEN lon END AS lon,
    CASE WHEN isfinite(lat) THEN lat END AS lat
FROM sensor_readings
