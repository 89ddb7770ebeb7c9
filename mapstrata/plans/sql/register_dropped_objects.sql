SELECT
    objecttype,
    o.identificatie AS id,
    CASE
        WHEN objecttype = 'verblijfsobject' AND count(u.identificatie) = 0 THEN 'no_usage'
        WHEN count(a.identificatie) = 0 THEN 'no_address'
        WHEN count(s.identificatie) = 0 THEN 'no_street'
        WHEN count(t.identificatie) = 0 THEN 'no_town'
    END AS reason
FROM address_objects o
LEFT JOIN unit_usages u ON u.identificatie = o.identificatie
LEFT JOIN addresses a ON a.identificatie = o.hoofdadres
LEFT JOIN streets s ON s.identificatie = a.gerelateerdeopenbareruimte
LEFT JOIN towns t ON t.identificatie = s.gerelateerdewoonplaats
GROUP BY objecttype, o.identificatie
HAVING reason IS NOT NULL
