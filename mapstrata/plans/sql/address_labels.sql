SELECT
    a.identificatie AS id,
    (SELECT min(openbareruimtenaam) FROM streets s WHERE s.identificatie = a.gerelateerdeopenbareruimte)
        || coalesce(' ' || huisnummer || concat(' ' || huisletter, ' ' || huisnummertoevoeging), '') AS label,
    lower(huisnummer || concat(huisletter, huisnummertoevoeging)) AS number_key,
    lower(postcode) || number_key AS address_key
FROM addresses a
