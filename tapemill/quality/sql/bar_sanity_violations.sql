WITH rules AS (
    SELECT symbol, ts, raw_id,
        list_count([open_price, high_price, low_price, close_price]) < 4 OR volume IS NULL
            AS missing_value,
        open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
            AS price_not_positive,
        volume < 0 AS negative_volume,
        high_price < low_price AS high_below_low,
        open_price > high_price OR close_price > high_price
            OR open_price < low_price OR close_price < low_price AS outside_range
    FROM (${current_bars})
)
SELECT symbol, ts, rule_name, raw_id
FROM (UNPIVOT rules ON COLUMNS(* EXCLUDE (symbol, ts, raw_id)) INTO NAME rule_name VALUE broken)
WHERE broken
