-- holding weights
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
), mv AS (
  SELECT fund, instrument_id, CAST(coalesce(mid_value, offer_value, bid_value) AS DECIMAL(18,2)) AS market_value FROM held
), tot AS (SELECT fund, sum(market_value) AS total FROM mv GROUP BY fund)
SELECT m.fund, m.instrument_id, m.market_value,
  CAST(CASE WHEN m.market_value IS NULL OR t.total IS NULL OR t.total = 0 THEN NULL
       ELSE round(CAST(m.market_value AS DECIMAL(38,10)) * 100 / t.total, 3) END AS DECIMAL(38,3)) AS weight
FROM mv m LEFT JOIN tot t ON m.fund = t.fund
