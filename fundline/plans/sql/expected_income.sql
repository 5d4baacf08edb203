-- expected income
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
), sums AS (
  SELECT fund, instrument_id, sum(mid_position) AS holding FROM held GROUP BY ALL
), income AS (
  SELECT * FROM fund_transactions WHERE id IN (SELECT max(id) FROM fund_transactions GROUP BY applied_id)
    AND type IN ('DV', 'FD', 'IN') AND status <> 'XOP' AND gross_amount <> 0 AND ex_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
), payments AS (
  SELECT * FROM income WHERE id IN (SELECT max(id) FROM income GROUP BY instrument_id, ex_date)
)
SELECT s.fund, s.instrument_id, CAST(p.ex_date + INTERVAL 1 YEAR AS DATE) AS expected_date, s.holding, p.unit_price AS rate, p.price_ccy AS currency,
  round(CAST(s.holding AS DECIMAL(19,4)) * p.unit_price, 2) AS amount
FROM sums s JOIN payments p ON s.instrument_id = p.instrument_id
