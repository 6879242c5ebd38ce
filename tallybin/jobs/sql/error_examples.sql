-- uses: flagged_records
SELECT error_no, row_number() OVER (PARTITION BY error_no ORDER BY severity DESC, record_id)::INT AS example_no,
    record_id, severity
FROM flagged_records
QUALIFY example_no <= 2
