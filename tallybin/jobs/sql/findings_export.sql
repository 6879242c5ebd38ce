-- uses: findings
SELECT kind, subject,
    (row_number() OVER (PARTITION BY kind, subject ORDER BY line NULLS FIRST) - 1)::INT AS entry_no,
    line, target, amount, verdict, event_date, decision_date
FROM findings
