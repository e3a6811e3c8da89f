-- uses: upper_case_totals
SELECT cycle_year, candidate_id, list(coalesce(amount, 0) ORDER BY industry) AS amounts, sum(amount) AS amount
FROM (SELECT DISTINCT cycle_year, candidate_id FROM upper_case_totals)
JOIN (SELECT DISTINCT cycle_year, industry FROM upper_case_totals) USING (cycle_year)
LEFT JOIN upper_case_totals USING (cycle_year, candidate_id, industry)
GROUP BY ALL
