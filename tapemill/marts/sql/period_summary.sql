WITH sums AS (
    SELECT symbol, period_kind, date_trunc(period_kind, ts)::DATE AS period_start,
        first(open_price ORDER BY ts) AS open_price,
        max(high_price) AS high_price,
        min(low_price) AS low_price,
        last(close_price ORDER BY ts) AS close_price,
        sum(volume) AS traded,
        sum(close_ticks * volume) AS turnover,
        count(DISTINCT trade_date) AS trading_days
    FROM (${current_bars}), unnest(['week', 'month']) kinds(period_kind)
    GROUP BY ALL
)
SELECT symbol, period_kind, period_start, open_price, high_price, low_price, close_price,
    traded::BIGINT AS total_volume, (${exact_vwap}) AS vwap, trading_days
FROM sums
