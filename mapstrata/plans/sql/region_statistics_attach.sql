WITH records AS (${census_records})
SELECT
    statistic.record_no AS statistic_no,
    region.record_no AS region_no,
    statistic.region_id,
    region.record_no IS NULL AS orphan,
    region.admn_level,
    region.title,
    statistic.aant_inw
FROM records statistic
LEFT JOIN records region ON region.is_region AND region.region_id = statistic.region_id
WHERE statistic.is_statistic
