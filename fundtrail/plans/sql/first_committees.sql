SELECT * FROM committees
WHERE cmte_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cycle_year, cmte_id ORDER BY row_no) = 1
