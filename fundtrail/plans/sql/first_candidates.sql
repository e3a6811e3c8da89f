SELECT * FROM candidates
WHERE cid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cycle_year, cid ORDER BY row_no) = 1
