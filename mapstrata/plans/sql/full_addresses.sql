-- Every combination of an address row, a row of its street and a row of that street's town.
SELECT
    a.identificatie AS hoofdadres,
    openbareruimtenaam AS straat,
    huisnummer,
    huisletter,
    huisnummertoevoeging AS toevoeging,
    postcode,
    lower(postcode || huisnummer || concat(huisletter, huisnummertoevoeging)) AS postcode_huisnummer,
    woonplaatsnaam AS woonplaats
FROM addresses a
JOIN streets s ON s.identificatie = a.gerelateerdeopenbareruimte
JOIN towns t ON t.identificatie = s.gerelateerdewoonplaats
