-- uses: upper_case_totals, excluded_codes
SELECT cycle_year, candidate_id,
       row_number() OVER (PARTITION BY cycle_year, candidate_id ORDER BY round(amount, 2) DESC, industry)::INT AS place,
       industry, amount, amount / sum(amount) OVER (PARTITION BY cycle_year, candidate_id) AS amount_share
FROM upper_case_totals
WHERE industry <> 'NAN' AND industry NOT IN (FROM excluded_codes) AND round(amount, 2) > 0
QUALIFY place <= 5
