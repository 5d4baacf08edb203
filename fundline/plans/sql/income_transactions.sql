-- income transactions
SELECT id, type, status, gross_amount FROM fund_transactions WHERE type IN ('DV', 'FD', 'IN') AND status <> 'XOP' AND gross_amount <> 0
