SELECT left(postcode, 4) AS pc4, left(postcode, 5) AS pc5, postcode AS pc6, lon, lat
FROM (${unit_rows}) unit
JOIN addresses ON addresses.identificatie = unit.hoofdadres
WHERE postcode IS NOT NULL
