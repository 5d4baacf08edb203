-- feed names from paths
SELECT path, split_part(path, '/', 2) AS app, CASE WHEN strpos(CASE WHEN strpos(regexp_extract(path, '([^/]*)$', 1), '.') > 0 THEN regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(path, '([^/]*)$', 1) END, '_') > 0 THEN regexp_extract(CASE WHEN strpos(regexp_extract(path, '([^/]*)$', 1), '.') > 0 THEN regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(path, '([^/]*)$', 1) END, '^(.*)_[^_]*$', 1) ELSE CASE WHEN strpos(regexp_extract(path, '([^/]*)$', 1), '.') > 0 THEN regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)\.[^.]*$', 1) ELSE regexp_extract(path, '([^/]*)$', 1) END END AS job FROM feed_files
