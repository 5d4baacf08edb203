-- trailing window transactions
SELECT id, transaction_date, trade_date FROM fund_transactions WHERE transaction_date > DATE '2026-06-30' - INTERVAL 720 DAY AND trade_date <= DATE '2026-06-30'
