-- The last row entered for each kind, subject and line.
SELECT * FROM review_log
QUALIFY row_number() OVER (PARTITION BY kind, subject, line ORDER BY review_id DESC) = 1
