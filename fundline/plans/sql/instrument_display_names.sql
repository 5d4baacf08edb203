-- instrument display names
SELECT instrument_id, coalesce(issuer, '') || ' ' || coalesce(issue, '') AS stock_name FROM instruments
