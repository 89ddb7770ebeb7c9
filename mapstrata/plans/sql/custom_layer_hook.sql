SELECT
    record_no,
    'hood.' || bu_code AS id,
    CASE WHEN NOT regexp_full_match(bu_naam, '[[:space:]]*') THEN bu_naam ELSE bu_code END AS title,
    aant_inw AS residents,
    aantal_hh AS households,
    CASE WHEN aantal_hh > 0 THEN aant_inw / aantal_hh END AS household_size
FROM region_shapes
WHERE dataset = 'buurt' AND NOT regexp_full_match(bu_code, '[[:space:]]*') AND aant_inw >= 0
