SELECT *
FROM (${market_summary_latest})
JOIN (
    SELECT symbol, ts::DATE AS trade_date,
        bool_or(ingested_at >= TIMESTAMPTZ '2026-03-05 00:00:00+00') AS refreshed
    FROM staged_bars
    GROUP BY ALL
) USING (symbol, trade_date)
