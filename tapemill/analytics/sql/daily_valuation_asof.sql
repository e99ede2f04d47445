SELECT c.symbol, trade_date, close_price, raw_id AS profile_id, eps, market_cap,
    CASE WHEN eps > 0 THEN close_price / eps END AS price_to_earnings,
    CASE WHEN fifty_two_week_high > fifty_two_week_low
        THEN (close_price - fifty_two_week_low) / (fifty_two_week_high - fifty_two_week_low)
    END AS range_position
FROM (${daily_closes}) c
ASOF LEFT JOIN (${counted_profiles}) p ON p.symbol = c.symbol AND trade_date::TIMESTAMP > known_at
