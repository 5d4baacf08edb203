-- holdings changes
WITH dates AS (
  SELECT fund, position_date, lag(position_date) OVER (PARTITION BY fund ORDER BY position_date) AS before FROM
    (SELECT DISTINCT fund, position_date FROM positions WHERE issuer IS NOT NULL AND issuer NOT LIKE '%CASH%')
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
  SELECT fund, position_date, sum(coalesce(mid_value, offer_value, bid_value)) AS v, count(DISTINCT instrument_id) AS n FROM held GROUP BY ALL
), ids AS (SELECT DISTINCT fund, position_date, instrument_id FROM held),
opened AS (
  SELECT i.fund, i.position_date, count(*) AS n FROM ids i JOIN dates d USING (fund, position_date)
  WHERE NOT EXISTS (SELECT 1 FROM ids b WHERE b.fund = i.fund AND b.position_date = d.before AND b.instrument_id = i.instrument_id) GROUP BY ALL
), closed AS (
  SELECT d.fund, d.position_date, count(*) AS n FROM dates d JOIN ids b ON b.fund = d.fund AND b.position_date = d.before
  WHERE NOT EXISTS (SELECT 1 FROM ids i WHERE i.fund = d.fund AND i.position_date = d.position_date AND i.instrument_id = b.instrument_id) GROUP BY ALL
)
SELECT d.fund, d.position_date, CAST(s.v AS DECIMAL(28,2)) AS investment, CAST(s.v - b.v AS DECIMAL(28,2)) AS investment_change,
  coalesce(s.n, 0) AS instruments, coalesce(o.n, 0) AS opened, coalesce(c.n, 0) AS closed
FROM dates d LEFT JOIN sums s USING (fund, position_date) LEFT JOIN sums b ON b.fund = d.fund AND b.position_date = d.before
LEFT JOIN opened o ON o.fund = d.fund AND o.position_date = d.position_date LEFT JOIN closed c ON c.fund = d.fund AND c.position_date = d.position_date
