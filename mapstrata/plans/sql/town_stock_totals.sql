SELECT
    ['town_usage', 'town', 'usage', 'all'][grouping(woonplaats, gebruiksdoel) + 1] AS level,
    woonplaats,
    gebruiksdoel,
    count(*) AS n_units,
    (sum(oppervlakte) FILTER (oppervlakte NOT IN (1, 999999)))::BIGINT AS total_area,
    median(oppervlakte::DOUBLE) FILTER (oppervlakte NOT IN (1, 999999)) AS median_area,
    count(DISTINCT postcode) AS n_postcodes
FROM (${address_unit_layer})
GROUP BY CUBE (woonplaats, gebruiksdoel)
