WITH documents AS (
    SELECT *, TRY_CAST(raw_data AS JSON) AS d FROM raw_overview
), typed AS (
    SELECT id, symbol, ingested_at,
        [
            CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END
            FOR value IN json_extract(d, ['Symbol', 'Name', 'Exchange', 'Sector', 'Industry'])
        ] AS texts,
        [
            (${finite_number})
            FOR text IN [d ->> 'MarketCapitalization', d ->> 'PERatio', d ->> 'EPS',
                d ->> 'DividendYield', d ->> '52WeekHigh', d ->> '52WeekLow']
        ] AS numbers
    FROM documents
)
SELECT id AS raw_id, symbol AS requested_symbol, texts[1] AS symbol, texts[2] AS name,
    texts[3] AS exchange, texts[4] AS sector, texts[5] AS industry, numbers[1] AS market_cap,
    numbers[2] AS pe_ratio, numbers[3] AS eps, numbers[4] AS dividend_yield,
    numbers[5] AS fifty_two_week_high, numbers[6] AS fifty_two_week_low, ingested_at
FROM typed
WHERE texts[1] IS NOT NULL
