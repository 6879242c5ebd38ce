-- uses: priced_lines
SELECT date_trunc('month', order_date)::DATE AS period, count(*) AS order_lines,
    sum(qty_ordered * unit_price) AS purchases, count(*) FILTER (rush) AS rush_lines,
    sum(if(rush, freight, 0)) AS rush_freight, sum(premium) AS rush_premium,
    rush_freight + rush_premium AS rush_spend
FROM priced_lines
GROUP BY 1
