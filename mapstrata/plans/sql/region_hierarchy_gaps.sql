WITH records AS (${census_records}),
links AS (
    SELECT record_no, dataset, code, 'gemeente' AS parent_dataset, gm_code AS parent_code
    FROM records
    WHERE admn_level > 3
    UNION ALL
    SELECT record_no, dataset, code, 'wijk', wk_code FROM records WHERE admn_level > 4
)
SELECT *, if(regexp_full_match(concat(parent_code), '[[:space:]]*'), 'blank', 'unknown') AS gap
FROM links
WHERE gap = 'blank' OR NOT EXISTS (FROM records r WHERE r.dataset = parent_dataset AND r.code = parent_code)
