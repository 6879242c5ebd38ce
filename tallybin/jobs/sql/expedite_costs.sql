-- uses: priced_lines, position_causes
WITH traced AS (
    SELECT coalesce(cause, 'untracked') AS found, freight, premium
    FROM priced_lines LEFT JOIN position_causes p
        ON scenario = 'as_is' AND p.item_number = article AND position_date = order_date
    WHERE rush AND year(order_date) = 2025
)
SELECT coalesce(found, 'all') AS cause, count(*) AS rush_lines, coalesce(sum(freight), 0) AS freight,
    coalesce(sum(premium), 0) AS premium
FROM traced
GROUP BY ROLLUP (found)
