WITH spans AS (
    SELECT symbol, min(ts) AS starts, max(ts) + INTERVAL 1 MINUTE AS ends
    FROM (${stage_intraday_bars}) GROUP BY symbol, raw_id
), gaps AS (
    SELECT own.symbol, own.ends AS gap_start, min(later.starts) AS gap_end
    FROM spans own JOIN spans later ON later.symbol = own.symbol AND later.ends > own.ends
    GROUP BY ALL
), sessions AS (
    SELECT symbol, gap_start, gap_end, date_sub(
        'second', greatest(gap_start, day + INTERVAL 4 HOUR), least(gap_end, day + INTERVAL 20 HOUR)
    ) AS seconds
    FROM gaps, unnest(generate_series(gap_start::DATE, gap_end::DATE, INTERVAL 1 DAY)) d(day)
    WHERE isodow(day) <= 5
)
SELECT symbol, gap_start, gap_end, (sum(seconds) // 60)::BIGINT AS gap_minutes
FROM sessions WHERE seconds > 0
GROUP BY ALL HAVING gap_minutes > 0
