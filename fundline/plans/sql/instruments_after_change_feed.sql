-- instruments after change feed
WITH last AS (
  SELECT instrument_id, issuer, price_ccy FROM fund_transactions t
  WHERE id = (SELECT max(id) FROM fund_transactions q WHERE q.instrument_id = t.instrument_id)
)
SELECT i.instrument_id, CASE WHEN l.instrument_id IS NOT NULL THEN l.issuer ELSE i.issuer END AS issuer, i.issue,
  CASE WHEN l.instrument_id IS NOT NULL THEN l.price_ccy ELSE i.currency END AS currency, i.country_code, i.sedol, i.isin, i.ric
FROM instruments i LEFT JOIN last l ON i.instrument_id = l.instrument_id
