-- uses: postings, live_records
SELECT canonical_item_number, date_trunc('week', txn_date)::DATE AS week_start, sum(used) AS units,
    sum(if(type = 'BACKFLUSH', used, 0)) AS backflush_units, count(*) AS postings
FROM postings JOIN live_records USING (item_number)
WHERE used IS NOT NULL
GROUP BY ALL
