-- pricing files matching
SELECT path, modified FROM feed_files WHERE starts_with(path, 'landing/pricing/') AND regexp_full_match(path, 'landing/pricing/[^/]+/eod_prices_[^/]+\.csv')
