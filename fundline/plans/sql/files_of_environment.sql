-- files of environment
SELECT path, modified, size_bytes FROM feed_files WHERE path LIKE 'landing/%/prod/%'
