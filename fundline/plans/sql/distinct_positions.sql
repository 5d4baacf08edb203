-- distinct positions
SELECT DISTINCT * FROM positions
