-- trade notionals
SELECT trade_seq, CAST(CASE WHEN qty IS NOT NULL AND qty <> 0 THEN CAST(qty AS DECIMAL(20,0)) * price END AS DECIMAL(38,2)) AS notional FROM trades
