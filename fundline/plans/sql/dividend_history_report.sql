-- dividend history report
WITH members AS (SELECT DISTINCT unnest(group_codes) AS group_code, fund FROM funds),
recent AS (
  SELECT m.group_code, t.* FROM fund_transactions t JOIN members m ON t.fund = m.fund
  WHERE t.transaction_date > DATE '2026-06-30' - INTERVAL 720 DAY AND t.trade_date <= DATE '2026-06-30'
), cur AS (
  SELECT r.* FROM recent r WHERE r.id = (SELECT max(id) FROM recent q WHERE q.group_code = r.group_code AND q.applied_id = r.applied_id)
)
SELECT c.group_code, c.fund, c.number, c.extract_time, c.ticker, CASE WHEN regexp_replace(i.sedol, '^0+', '') = '' THEN NULL ELSE regexp_replace(i.sedol, '^0+', '') END AS sedol, i.isin, c.issuer, 'Paid' AS status,
  c.shares, c.gross_amount AS net_amount, c.unit_price AS rate, c.ex_date, c.settlement_date AS pay_date, c.price_ccy AS instrument_ccy,
  c.settlement_ccy AS dividend_ccy, c.exchange_rate, c.id
FROM cur c JOIN instruments i ON c.instrument_id = i.instrument_id
WHERE c.type IN ('DV', 'FD', 'IN') AND c.status <> 'XOP' AND c.gross_amount <> 0
