SELECT symbol, ts::DATE AS trade_date, count(*) AS view_bars, max(ingested_at) AS last_ingested_at,
    count(*) FILTER (ingested_at < TIMESTAMPTZ '2026-03-17 00:00:00+00') AS published_bars,
    CASE published_bars WHEN 0 THEN 'unpublished' WHEN view_bars THEN 'current' ELSE 'stale' END
        AS status,
    view_bars AS rebuilt_bars
FROM (${stage_intraday_bars})
GROUP BY symbol, trade_date
