-- files beyond retention
SELECT * FROM (SELECT job, path, modified, CAST(row_number() OVER (PARTITION BY job ORDER BY modified DESC, path DESC) AS BIGINT) AS rank FROM (SELECT CASE WHEN strpos(CASE WHEN strpos(regexp_extract(path, '([^/]*)$', 1), '.') > 0 THEN regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(path, '([^/]*)$', 1) END, '_') > 0 THEN regexp_extract(CASE WHEN strpos(regexp_extract(path, '([^/]*)$', 1), '.') > 0 THEN regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(path, '([^/]*)$', 1) END, '^(.*)_[^_]*$', 1) ELSE CASE WHEN strpos(regexp_extract(path, '([^/]*)$', 1), '.') > 0 THEN regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(path, '([^/]*)$', 1) END END AS job, path, modified FROM feed_files)) WHERE rank > 180
