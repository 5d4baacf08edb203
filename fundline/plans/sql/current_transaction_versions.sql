-- current transaction versions
SELECT * FROM fund_transactions WHERE id IN (SELECT max(id) FROM fund_transactions GROUP BY applied_id)
