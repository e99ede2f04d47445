WITH merged AS (
    SELECT *
    FROM (SELECT * FROM staged_bars UNION ALL BY NAME SELECT * FROM (${stage_intraday_bars}))
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at DESC, raw_id DESC) = 1
)
SELECT symbol, ts, m.open_price, m.high_price, m.low_price, m.close_price, m.volume,
    m.ingested_at, m.raw_id,
    CASE
        WHEN s.raw_id IS NULL THEN 'inserted'
        WHEN (m.open_price, m.high_price, m.low_price, m.close_price, m.volume) IS DISTINCT FROM
            (s.open_price, s.high_price, s.low_price, s.close_price, s.volume) THEN 'revised'
        ELSE 'unchanged'
    END AS merge_action
FROM merged m
LEFT JOIN (${current_bars}) s USING (symbol, ts)
