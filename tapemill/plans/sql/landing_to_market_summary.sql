WITH raw_intraday AS (
    SELECT row_number() OVER (ORDER BY request_id, pos) AS id, symbol, body AS raw_data,
        finished_at AS ingested_at
    FROM (${deciding_attempts})
    WHERE data_type = 'intraday' AND outcome = 'ok' AND length(symbol) <= 10
), staged_bars AS (${stage_intraday_bars})
SELECT * FROM (${market_summary_latest})
