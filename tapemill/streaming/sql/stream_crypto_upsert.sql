SELECT * FROM (${current_coin_days})
