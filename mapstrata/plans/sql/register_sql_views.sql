WITH objects AS (
    SELECT 'vbo' AS view_name, straat, huisnummer, huisletter, toevoeging, woonplaats
    FROM (${address_unit_layer})
    UNION ALL
    SELECT objecttype, straat, huisnummer, huisletter, toevoeging, woonplaats
    FROM address_objects
    JOIN (${full_addresses}) USING (hoofdadres)
    WHERE objecttype IN ('ligplaats', 'standplaats')
    QUALIFY row_number() OVER (
        PARTITION BY objecttype, identificatie
        ORDER BY status, straat, huisnummer, huisletter, toevoeging, postcode, postcode_huisnummer, woonplaats
    ) = 1
)
SELECT
    view_name,
    woonplaats,
    count(*) AS n_objects,
    min(straat || coalesce(' ' || huisnummer || concat(' ' || huisletter, ' ' || toevoeging), '')) AS first_label,
    count(DISTINCT lower(huisnummer || concat(huisletter, toevoeging))) AS n_number_keys
FROM objects
GROUP BY view_name, woonplaats
