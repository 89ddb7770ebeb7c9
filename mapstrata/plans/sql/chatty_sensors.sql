SELECT sensor_id, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM sensor_readings
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
QUALIFY 100 * n_estimate >= n_total
