-- reported and missing holdings
WITH 
snap_d AS (
  SELECT fund, max(position_date) AS d FROM positions
  WHERE issuer IS NOT NULL AND issuer NOT LIKE '%CASH%' GROUP BY fund
), snap_t AS (
  SELECT p.fund, s.d, max(p.position_time) AS t FROM positions p JOIN snap_d s ON p.fund = s.fund AND p.position_date = s.d
  GROUP BY p.fund, s.d
), snap AS (
  SELECT p.fund, s.d, s.t, max(p.official_yn) AS o FROM positions p
  JOIN snap_t s ON p.fund = s.fund AND p.position_date = s.d AND p.position_time = s.t GROUP BY p.fund, s.d, s.t
), snap_rows AS (
  SELECT p.* FROM positions p JOIN snap s
  ON p.fund = s.fund AND p.position_date = s.d AND p.position_time = s.t AND p.official_yn = s.o
), held AS (
  SELECT * FROM snap_rows
  WHERE secid <> 'CASH'
    AND NOT (coalesce(price_source, 'NONE') = 'CUSTODIAN' AND accrued_interest <> 0 AND mid_position = 0)
    AND NOT (substr(class_main, 1, 3) = '005' OR substr(class_main, 1, 3) = '040'
             OR (substr(class_main, 1, 3) >= '010' AND substr(class_alt, 1, 3) < '010')
             OR class_main = '000000000')
)
SELECT h.fund, CASE
    WHEN NOT EXISTS (SELECT 1 FROM instruments i WHERE i.instrument_id = h.instrument_id) THEN 'No Instrument'
    WHEN NOT EXISTS (SELECT 1 FROM instruments i JOIN countries c ON i.country_code = c.country_code WHERE i.instrument_id = h.instrument_id) THEN 'No Country'
    WHEN NOT EXISTS (SELECT 1 FROM instrument_classes k WHERE k.instrument_id = h.instrument_id AND k.scheme = 'SECTOR'
                     AND k.start_date <= h.position_date AND h.position_date <= k.end_date) THEN 'No Sector'
    ELSE 'Reported' END AS outcome,
  count(*) AS holdings, CAST(sum(coalesce(mid_value, offer_value, bid_value)) AS DECIMAL(28,2)) AS market_value
FROM held h GROUP BY ALL
