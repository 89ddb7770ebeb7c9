SELECT DISTINCT ON (unit.identificatie)
    unit.identificatie AS id,
    housing.pand_ids,
    status,
    gebruiksdoel,
    oppervlakte,
    address.* EXCLUDE (hoofdadres),
    lon,
    lat
FROM (${unit_rows}) unit
JOIN unit_usages USING (identificatie)
JOIN (${full_addresses}) address ON address.hoofdadres = unit.hoofdadres
LEFT JOIN (
    SELECT link.identificatie, string_agg(b.identificatie::VARCHAR, ',' ORDER BY b.identificatie) AS pand_ids
    FROM unit_buildings link
    JOIN buildings b ON b.identificatie = link.gerelateerdpand
    GROUP BY link.identificatie
) housing USING (identificatie)
ORDER BY
    id, status, gebruiksdoel, oppervlakte, straat, huisnummer, huisletter, toevoeging, postcode,
    postcode_huisnummer, woonplaats, lon, lat
