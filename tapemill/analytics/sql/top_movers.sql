SELECT trade_date, if(growth > 1, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(growth - 1) DESC, symbol)::INT
        AS place,
    symbol, close_price, growth - 1 AS daily_return
FROM (${daily_closes})
WHERE growth <> 1
QUALIFY place <= 10
