-- uses: findings, merges
SELECT coalesce(survivor, subject) AS canonical_item_number, sum(amount) AS unrecorded
FROM findings LEFT JOIN merges ON retired = subject
WHERE kind = 'UNRECORDED' AND amount > 0
GROUP BY ALL
