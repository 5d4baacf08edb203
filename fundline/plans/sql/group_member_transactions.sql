-- group member transactions
SELECT t.id, t.fund FROM fund_transactions t WHERE t.fund IN (SELECT fund FROM funds WHERE list_contains(group_codes, 'GRP01'))
