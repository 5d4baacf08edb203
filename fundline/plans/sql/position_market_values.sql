-- position market values
SELECT fund, instrument_id, position_date, position_time, official_yn, coalesce(mid_value, offer_value, bid_value) AS market_value FROM positions
