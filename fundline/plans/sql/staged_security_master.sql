-- extract security master
SELECT 'SECMASTER' AS source, i.instrument_id, i.issuer AS issuer_name, i.issue AS issue_name, i.currency AS ccy, i.country_code AS country,
  c.iso3 AS country_iso3, i.isin, i.sedol FROM instruments i LEFT JOIN countries c ON i.country_code IS NOT DISTINCT FROM c.country_code
