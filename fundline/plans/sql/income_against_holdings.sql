-- income against holdings
WITH dates AS (
  SELECT DISTINCT fund, position_date FROM positions WHERE issuer IS NOT NULL AND issuer NOT LIKE '%CASH%'
), times AS (
  SELECT fund, position_date, max(position_time) AS t FROM positions GROUP BY fund, position_date
), slots AS (
  SELECT p.fund, p.position_date, t.t, max(p.official_yn) AS o FROM positions p
  JOIN times t ON p.fund = t.fund AND p.position_date = t.position_date AND p.position_time = t.t GROUP BY ALL
), held AS (
  SELECT p.* FROM positions p JOIN slots s ON p.fund = s.fund AND p.position_date = s.position_date AND p.position_time = s.t AND p.official_yn = s.o
  WHERE secid <> 'CASH'
    AND NOT (coalesce(price_source, 'NONE') = 'CUSTODIAN' AND accrued_interest <> 0 AND mid_position = 0)
    AND NOT (substr(class_main, 1, 3) = '005' OR substr(class_main, 1, 3) = '040'
             OR (substr(class_main, 1, 3) >= '010' AND substr(class_alt, 1, 3) < '010')
             OR class_main = '000000000')
), sums AS (
  SELECT fund, position_date, instrument_id, sum(mid_position) AS n FROM held GROUP BY ALL
), paid AS (
  SELECT t.*, (SELECT max(d.position_date) FROM dates d WHERE d.fund = t.fund AND d.position_date < t.ex_date) AS holding_date
  FROM fund_transactions t WHERE id IN (SELECT max(id) FROM fund_transactions GROUP BY applied_id)
    AND type IN ('DV', 'FD', 'IN') AND status <> 'XOP' AND gross_amount <> 0
), amounts AS (
  SELECT p.*, CASE WHEN p.holding_date IS NULL THEN NULL WHEN s.fund IS NULL THEN 0 ELSE s.n END AS quantity
  FROM paid p LEFT JOIN sums s ON s.fund = p.fund AND s.position_date = p.holding_date AND s.instrument_id = p.instrument_id
), expectations AS (
  SELECT *, round(CAST(quantity AS DECIMAL(19,4)) * unit_price, 2) AS expected FROM amounts
)
SELECT id, fund, instrument_id, ex_date, holding_date, CAST(quantity AS DECIMAL(28,4)) AS held, expected, gross_amount AS paid, gross_amount - expected AS difference
FROM expectations
