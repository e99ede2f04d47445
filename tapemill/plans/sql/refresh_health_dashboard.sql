WITH calls AS (
    SELECT DISTINCT request_id, pos, symbol, success, records_loaded > 0 AS is_load,
        epoch_us(ingested_at) AS micros, epoch_us(ingested_at) - epoch_us(requested_at) AS latency
    FROM ingestion_log
), ticks AS (
    SELECT DISTINCT (micros + 299999999) // 300000000 * 300000000 AS mark FROM calls
), figures AS (
    SELECT mark,
        avg(latency) FILTER (is_load AND latency >= 0 AND mark - micros < 3600000000) AS latency,
        count(*) FILTER (success) AS successes, count(*) FILTER (NOT success) AS failures,
        count(DISTINCT symbol) FILTER (is_load AND mark - micros < 300000000) AS green,
        count(DISTINCT symbol) FILTER (is_load AND mark - micros < 900000000) AS not_red
    FROM ticks JOIN calls ON micros <= mark AND micros > mark - 86400000000
    GROUP BY mark
), debuts AS (
    SELECT min(micros) AS debut FROM calls GROUP BY symbol
)
SELECT to_timestamp(mark // 1000000) AS tick, latency / 1000000 AS mean_latency_seconds,
    successes, failures, green AS green_symbols, not_red - green AS yellow_symbols,
    (SELECT count(*) FROM debuts WHERE debut <= mark) - not_red AS red_symbols
FROM figures
