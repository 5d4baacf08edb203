-- instruments by country issuer
SELECT CAST(row_number() OVER (ORDER BY country_code ASC NULLS LAST, issuer ASC NULLS LAST, instrument_id) - 1 AS BIGINT) AS ordinal,
  instrument_id, country_code, issuer FROM instruments
