WITH numbered AS (
    SELECT fetcher_id, outcome, epoch_us(requested_at) AS micros, row_number() OVER (
        PARTITION BY fetcher_id ORDER BY requested_at, request_id, pos, attempt
    ) AS number
    FROM (${classified_attempts}) LEFT JOIN request_fetchers USING (request_id)
), paced AS (
    SELECT own.*,
        max(own.number - earlier.number + 1 - (own.micros - earlier.micros) / 12000000) AS used
    FROM numbered own
    LEFT JOIN numbered earlier
        ON earlier.fetcher_id = own.fetcher_id AND earlier.number <= own.number
    GROUP BY ALL
)
SELECT fetcher_id, to_timestamp(micros // 3600000000 * 3600) AS hour_start,
    count(*) AS attempts, max(used) AS peak_used, count(*) FILTER (used > 5) AS over_budget,
    count(*) FILTER (outcome = 'throttled') AS throttled,
    count(*) FILTER (used > 5 AND outcome = 'throttled') AS throttled_over_budget
FROM paced
GROUP BY ALL
