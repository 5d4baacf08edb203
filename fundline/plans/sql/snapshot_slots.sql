-- snapshot slots
WITH p AS (SELECT DISTINCT fund, position_date, position_time FROM positions),
c AS (SELECT DISTINCT fund, position_date, position_time FROM cash_components)
SELECT coalesce(p.fund, c.fund) AS fund, coalesce(p.position_date, c.position_date) AS position_date,
  coalesce(p.position_time, c.position_time) AS position_time,
  CASE WHEN p.fund IS NOT NULL AND c.fund IS NOT NULL THEN 'both' WHEN p.fund IS NOT NULL THEN 'positions' ELSE 'cash' END AS source
FROM p FULL OUTER JOIN c ON p.fund = c.fund AND p.position_date = c.position_date AND p.position_time = c.position_time
