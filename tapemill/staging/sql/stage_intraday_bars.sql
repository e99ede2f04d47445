SELECT * EXCLUDE (bar_interval)
FROM (${stage_intraday_intervals})
WHERE bar_interval = '1min'
