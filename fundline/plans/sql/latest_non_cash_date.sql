-- latest non cash date
SELECT fund, max(position_date) AS latest_date FROM positions WHERE issuer IS NOT NULL AND issuer NOT LIKE '%CASH%' GROUP BY fund
