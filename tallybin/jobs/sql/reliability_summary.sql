-- uses: balance_standing
SELECT as_of, if(abc IS NULL, 'all', 'abc') AS dimension, coalesce(abc, 'all') AS group_name,
    coalesce(s.reliability, 'all') AS reliability, count(*) AS item_count,
    coalesce(sum(stock_value), 0) AS stock_value
FROM balance_standing s
GROUP BY as_of, CUBE (abc, s.reliability)
UNION ALL
SELECT as_of, 'doubt', if(is_recent, 'large variance', 'no recent count'), reliability, count(*),
    coalesce(sum(stock_value), 0)
FROM balance_standing WHERE reliability = 'uncertain'
GROUP BY ALL
