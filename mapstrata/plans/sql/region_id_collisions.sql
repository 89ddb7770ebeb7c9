SELECT
    region_id,
    count(*) AS n_records,
    count(DISTINCT concat(code)) AS n_codes,
    count(*) FILTER (water = 'JA') AS n_water,
    min(record_no) AS first_record
FROM (${census_records})
WHERE is_region
GROUP BY region_id
HAVING n_records > 1
