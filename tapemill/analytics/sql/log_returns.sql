-- Each symbol's daily log returns.
SELECT symbol, trade_date, ln(growth) AS r FROM (${daily_closes}) WHERE growth IS NOT NULL
