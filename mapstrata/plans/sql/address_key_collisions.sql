SELECT
    lower(postcode || huisnummer || concat(huisletter, huisnummertoevoeging)) AS address_key,
    count(DISTINCT identificatie) AS n_addresses,
    count(DISTINCT huisnummer) AS n_numbers,
    min(identificatie) AS first_id,
    max(identificatie) AS last_id
FROM addresses
WHERE address_key IS NOT NULL
GROUP BY address_key
HAVING n_addresses > 1
