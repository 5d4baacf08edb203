-- transactions with instrument codes
SELECT t.id, t.number, i.issuer, i.isin, i.sedol FROM fund_transactions t JOIN instruments i ON t.instrument_id IS NOT DISTINCT FROM i.instrument_id
WHERE NOT (t.id IS NULL AND t.number IS NULL AND i.issuer IS NULL AND i.isin IS NULL AND i.sedol IS NULL)
