WITH gaps AS (
    SELECT
        *,
        (epoch_us(srv_ts) - epoch_us(lag(srv_ts) OVER (PARTITION BY sensor_id ORDER BY srv_ts))) / 1e6 AS silence
    FROM (${distinct_readings})
    WHERE sensor_id IS NOT NULL AND srv_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY sensor_id ORDER BY srv_ts) AS session FROM gaps
)
SELECT
    sensor_id,
    min(srv_ts) AS first_ts,
    max(srv_ts) AS last_ts,
    count(*) AS n_readings,
    max(silence) FILTER (silence > 1800) AS outage_s
FROM numbered
GROUP BY sensor_id, session
