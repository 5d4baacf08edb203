-- snapshot date labels
SELECT DISTINCT position_date, CAST(position_date - INTERVAL 1 DAY AS DATE) AS prev_day,
  upper(strftime(position_date, '%d-%b-%Y')) AS label, strftime(CAST(position_date - INTERVAL 1 DAY AS DATE), '%Y%m%d') AS stamp FROM positions
