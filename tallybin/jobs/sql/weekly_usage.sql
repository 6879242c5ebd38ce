-- uses: postings, posting_errors, live_records, unrecorded_usage
WITH weeks AS (
    SELECT canonical_item_number, date_trunc('week', txn_date)::DATE AS week_start,
        sum(used) AS posted, coalesce(sum(delta), 0) AS delta
    FROM postings
    JOIN live_records USING (item_number)
    LEFT JOIN (SELECT txn_id, sum(usage_delta) AS delta FROM posting_errors GROUP BY ALL) USING (txn_id)
    WHERE used IS NOT NULL
    GROUP BY ALL
)
SELECT canonical_item_number, week_start,
    greatest(0, posted + coalesce(unrecorded, 0) * posted
        / greatest(1, sum(posted) OVER (PARTITION BY canonical_item_number)) + delta) AS units
FROM weeks LEFT JOIN unrecorded_usage USING (canonical_item_number)
