-- uses: balance_reliability
WITH last_counts AS (
    SELECT item_number, max(count_date) AS last_count_date FROM cycle_counts WHERE count_date <= '2026-06-30' GROUP BY ALL
), records AS (
    SELECT item_number, abc, reliability, last_count_date, CASE abc WHEN 'A' THEN 1 WHEN 'B' THEN 3 ELSE 12 END AS gap,
        if(reliability = 'unreliable', 0, greatest(0, date_diff('month', DATE '2026-07-01', last_count_date) + gap))
            AS wait
    FROM balance_reliability LEFT JOIN last_counts USING (item_number) WHERE as_of = '2026-06-30'
), months AS (
    SELECT date_trunc('month', day)::DATE AS count_month, list(day::DATE ORDER BY day) AS days
    FROM range(DATE '2026-07-01', DATE '2027-07-01', INTERVAL 1 DAY) r(day) WHERE isodow(day) <= 5 GROUP BY ALL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY count_month) AS due,
        row_number() OVER (PARTITION BY count_month ORDER BY reliability <> 'unreliable', abc, item_number) AS count_rank
    FROM records JOIN months ON list_contains(range(wait, 12, gap), date_diff('month', DATE '2026-07-01', count_month))
)
SELECT item_number, count_month, abc, reliability, last_count_date, count_rank,
    days[ceil(count_rank / ceil(due / len(days)))::INT] AS planned_date
FROM ranked
