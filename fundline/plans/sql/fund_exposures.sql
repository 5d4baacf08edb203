-- fund exposures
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
), lines AS (
  SELECT h.position_date, h.fund, c.iso3 AS country, k.sector, coalesce(i.issuer, '') || ' ' || coalesce(i.issue, '') AS stock_name,
    i.currency, CASE WHEN regexp_replace(i.sedol, '^0+', '') = '' THEN NULL ELSE regexp_replace(i.sedol, '^0+', '') END AS sedol, i.isin, s.reference AS ticker, i.ric,
    CAST(coalesce(h.mid_value, h.offer_value, h.bid_value) AS DECIMAL(18,2)) AS market_value,
    CAST(h.mid_position AS DECIMAL(18,4)) AS holding, CAST(h.price AS DECIMAL(18,6)) AS price, CAST(h.exchange_rate AS DECIMAL(18,6)) AS exchange_rate
  FROM held h JOIN instruments i ON h.instrument_id = i.instrument_id JOIN countries c ON i.country_code = c.country_code
  JOIN instrument_classes k ON h.instrument_id = k.instrument_id AND k.scheme = 'SECTOR' AND k.start_date <= h.position_date AND h.position_date <= k.end_date
  LEFT JOIN instrument_synonyms s ON h.instrument_id = s.instrument_id AND s.synonym_type = 'TICKER' AND s.end_date > DATE '2026-06-29'
  UNION
  SELECT position_date, fund, NULL, NULL, 'Cash(Investable)', NULL, 'Cash', 'Cash', 'Cash', 'Cash', CAST((traded_capital_cash - unsettled_capital_long + management_fees_capital + short_term_investment + term_deposits_short + spot_fx + closed_forward_fx_short - estimated_distributions + collateral_received + traded_income_cash - unsettled_income) AS DECIMAL(18,2)), 0, 0, 0 FROM snap_cash
  UNION
  SELECT position_date, fund, NULL, NULL, 'Cash(Uninvestable)', NULL, 'Cash', 'Cash', 'Cash', 'Cash', CAST((unsettled_capital_long + traded_margin_cash + debentures + loans + term_deposits_long + repos + pending_cash + contra_futures + closed_forward_fx_long + open_forward_fx + unidentified + accrued_int_securities + accrued_int_cash + collateral_paid + unsettled_income) AS DECIMAL(18,2)), 0, 0, 0 FROM snap_cash
), by_dimension AS (
  SELECT fund, 'sector' AS dimension, CASE WHEN isin = 'Cash' THEN 'Cash' ELSE sector END AS bucket, market_value FROM lines
  UNION ALL SELECT fund, 'country', CASE WHEN isin = 'Cash' THEN 'Cash' ELSE country END, market_value FROM lines
  UNION ALL SELECT fund, 'currency', CASE WHEN isin = 'Cash' THEN 'Cash' ELSE currency END, market_value FROM lines
), tot AS (SELECT fund, sum(market_value) AS total FROM lines GROUP BY fund)
SELECT b.fund, b.dimension, b.bucket, count(*) AS lines, CAST(sum(b.market_value) AS DECIMAL(38,2)) AS market_value,
  CAST(CASE WHEN any_value(t.total) = 0 THEN NULL ELSE round(CAST(sum(b.market_value) AS DECIMAL(38,10)) * 100 / any_value(t.total), 3) END AS DECIMAL(38,3)) AS weight
FROM by_dimension b JOIN tot t ON b.fund = t.fund GROUP BY b.fund, b.dimension, b.bucket
