-- running fund amounts
SELECT id, fund, gross_amount,
  CAST(CASE WHEN gross_amount IS NULL THEN NULL ELSE sum(gross_amount) OVER (PARTITION BY fund ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS DECIMAL(38,2)) AS running_amount
FROM fund_transactions
