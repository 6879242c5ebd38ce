-- uses: balance_standing
SELECT item_number, as_of, reliability, stock_value, abc FROM balance_standing
