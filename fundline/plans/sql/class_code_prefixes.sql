-- class code prefixes
SELECT DISTINCT class_main, class_alt, substr(class_main, 1, 3) AS m, substr(class_alt, 1, 3) AS a,
  (substr(class_main, 1, 3) = '005' OR substr(class_main, 1, 3) = '040' OR (substr(class_main, 1, 3) >= '010' AND substr(class_alt, 1, 3) < '010') OR class_main = '000000000') AS excluded
FROM positions
