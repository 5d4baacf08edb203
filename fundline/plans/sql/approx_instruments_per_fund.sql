-- approx instruments per fund
SELECT fund, CAST(count(DISTINCT instrument_id) AS BIGINT) AS instruments FROM positions GROUP BY fund
