-- The last row entered for each kind and subject.
SELECT * FROM review_log
QUALIFY row_number() OVER (PARTITION BY kind, subject ORDER BY review_id DESC) = 1
