SELECT symbol, minutes || 'min' AS bar_interval,
    time_bucket(to_minutes(minutes), ts) AS bucket_start,
    first(open_price ORDER BY ts) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY ts) AS close_price,
    sum(volume)::BIGINT AS total_volume,
    count(*) AS record_count
FROM (${current_bars}), unnest([5, 15, 30, 60]) lengths(minutes)
GROUP BY ALL
