-- staged ledger
SELECT t.id, t.fund, f.name AS fund_name, f.base_ccy, t.number, t.type, t.status, t.trade_date, t.issuer, i.issuer AS master_issuer, i.isin, c.iso3, t.gross_amount, t.settlement_ccy
FROM fund_transactions t LEFT JOIN instruments i ON t.instrument_id = i.instrument_id
LEFT JOIN countries c ON i.country_code = c.country_code LEFT JOIN funds f ON t.fund = f.fund
