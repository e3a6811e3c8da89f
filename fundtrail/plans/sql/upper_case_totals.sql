-- uses: candidate_industry_totals
SELECT cycle_year, candidate_id, upper(industry) AS industry, sum(amount) AS amount
FROM candidate_industry_totals
GROUP BY 1, 2, 3
