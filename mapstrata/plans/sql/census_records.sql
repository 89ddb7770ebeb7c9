-- The municipality, district and neighbourhood records, with their level, own code, own name and region id.
SELECT
    *,
    (list_position(['gemeente', 'wijk', 'buurt'], dataset) + 2)::INTEGER AS admn_level,
    [gm_code, wk_code, bu_code][admn_level - 2] AS code,
    [gm_naam, wk_naam, bu_naam][admn_level - 2] AS title,
    CASE
        WHEN dataset = 'buurt' THEN concat('nl.', bu_code, '.', bu_naam)
        WHEN dataset = 'wijk' AND concat(gm_naam, wk_naam) = '' THEN concat('nl.', gm_code, '.', wk_code)
        WHEN dataset = 'wijk' THEN concat('nl.', gm_naam, '.', wk_naam)
        WHEN regexp_full_match(concat(gm_naam), '[[:space:]]*') THEN concat('nl.', gm_code)
        ELSE concat('nl.', gm_naam)
    END AS region_id,
    (dataset, region_id) != ('buurt', 'nl..') AS is_statistic,
    is_statistic AND (dataset, region_id) != ('gemeente', 'nl.') AS is_region
FROM region_shapes
WHERE dataset IN ('gemeente', 'wijk', 'buurt')
