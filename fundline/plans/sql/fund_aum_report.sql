-- fund aum report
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
), 
snap_cash AS (
  SELECT c.* FROM cash_components c JOIN snap s ON c.fund = s.fund AND c.position_date = s.d AND c.position_time = s.t
), inv AS (
  SELECT h.fund, sum(coalesce(h.mid_value, h.offer_value, h.bid_value)) AS investment
  FROM held h JOIN instruments i ON h.instrument_id = i.instrument_id JOIN countries c ON i.country_code = c.country_code
  JOIN instrument_classes k ON h.instrument_id = k.instrument_id AND k.scheme = 'SECTOR' AND k.start_date <= h.position_date AND h.position_date <= k.end_date
  GROUP BY h.fund
), cash AS (
  SELECT fund, CAST((traded_capital_cash - unsettled_capital_long + management_fees_capital + short_term_investment + term_deposits_short + spot_fx + closed_forward_fx_short - estimated_distributions + collateral_received + traded_income_cash - unsettled_income) AS DECIMAL(20,2)) + CAST((unsettled_capital_long + traded_margin_cash + debentures + loans + term_deposits_long + repos + pending_cash + contra_futures + closed_forward_fx_long + open_forward_fx + unidentified + accrued_int_securities + accrued_int_cash + collateral_paid + unsettled_income) AS DECIMAL(20,2)) AS cash FROM snap_cash
)
SELECT v.fund, f.base_ccy, CAST(v.investment AS DECIMAL(28,2)) AS investment, CAST(c.cash AS DECIMAL(28,2)) AS cash,
  CAST(v.investment + c.cash AS DECIMAL(28,2)) AS aum
FROM inv v JOIN funds f ON v.fund = f.fund JOIN cash c ON v.fund = c.fund
