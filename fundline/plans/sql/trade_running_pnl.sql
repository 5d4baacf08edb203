-- trade running pnl
WITH d AS (SELECT trade_seq, qty, price, memo, CAST(CASE WHEN qty IS NOT NULL AND qty <> 0 THEN CAST(qty AS DECIMAL(20,0)) * price END AS DECIMAL(38,2)) AS daily_pnl FROM trades)
SELECT trade_seq, qty, price, memo, daily_pnl,
  CAST(CASE WHEN daily_pnl IS NULL THEN NULL ELSE sum(daily_pnl) OVER (ORDER BY trade_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS DECIMAL(38,2)) AS running_pnl FROM d
