SELECT
    record_no,
    MAP {'landsgrens': 0, 'provincies': 1, 'gemeente': 3, 'wijk': 4, 'buurt': 5}[dataset] AS admn_level,
    [landsnaam, provincien, NULL, gm_naam, wk_naam, bu_naam][admn_level + 1] AS title,
    CASE WHEN admn_level >= 3 THEN gm_code END AS gemeente_code,
    CASE WHEN admn_level >= 4 THEN wk_code END AS wijk_code,
    CASE WHEN admn_level = 5 THEN bu_code END AS buurt_code
FROM region_shapes
WHERE admn_level IS NOT NULL
