WITH present AS (
    SELECT DISTINCT symbol, ts::DATE AS date FROM staged_bars
), calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM present)
), absent AS (
    SELECT symbol, date, day - row_number() OVER (PARTITION BY symbol ORDER BY day) AS gap
    FROM (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM present GROUP BY ALL)
    JOIN calendar ON date BETWEEN first_date AND last_date
    ANTI JOIN present USING (symbol, date)
)
SELECT symbol, min(date) AS first_missing, max(date) AS last_missing, count(*)::INT AS missing_days
FROM absent
GROUP BY symbol, gap
