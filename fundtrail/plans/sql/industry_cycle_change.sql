-- uses: upper_case_totals
WITH cells AS (
    SELECT * FROM upper_case_totals WHERE cycle_year BETWEEN 1990 AND 2016 AND cycle_year % 2 = 0
), sums AS (
    SELECT a.cycle_year, a.industry, sum(a.amount) AS amount, count(*) AS candidates, count(b.amount) AS kept
    FROM cells a
    LEFT JOIN cells b ON b.cycle_year = a.cycle_year - 2 AND b.candidate_id = a.candidate_id AND b.industry = a.industry
    GROUP BY ALL
)
SELECT a.cycle_year, a.industry, a.amount, a.candidates, b.amount AS previous_amount,
       CASE WHEN b.amount >= 0.005 THEN a.amount / b.amount END AS growth, a.kept AS kept_candidates
FROM sums a LEFT JOIN sums b ON b.cycle_year = a.cycle_year - 2 AND b.industry = a.industry
