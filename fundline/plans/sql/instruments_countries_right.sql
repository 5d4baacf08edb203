-- instruments countries right
SELECT c.country_code AS country_code, i.instrument_id, i.issuer, c.iso3, c.country_name FROM instruments i RIGHT JOIN countries c ON i.country_code IS NOT DISTINCT FROM c.country_code
