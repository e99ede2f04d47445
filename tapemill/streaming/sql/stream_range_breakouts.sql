WITH closes AS (
    SELECT b.symbol, ts, ts::DATE AS trade_date, close_price,
        fifty_two_week_high, fifty_two_week_low
    FROM (SELECT * FROM staged_bars WHERE close_price > 0) b
    ASOF JOIN (${counted_profiles}) p ON p.symbol = b.symbol AND ts::DATE::TIMESTAMP > known_at
)
SELECT symbol, trade_date, 'high' AS side, fifty_two_week_high AS bound, min(ts) AS first_ts,
    max(close_price) AS extreme_close
FROM closes WHERE close_price > fifty_two_week_high GROUP BY ALL
UNION ALL
SELECT symbol, trade_date, 'low', fifty_two_week_low, min(ts), min(close_price)
FROM closes WHERE close_price < fifty_two_week_low GROUP BY ALL
