-- instrument sedols
SELECT instrument_id, CASE WHEN regexp_replace(sedol, '^0+', '') = '' THEN NULL ELSE regexp_replace(sedol, '^0+', '') END AS sedol FROM instruments
