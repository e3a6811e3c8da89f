-- uses: candidate_industry_totals
SELECT cycle_year, candidate_id, count(*) AS industries, sum(amount) AS amount
FROM candidate_industry_totals
WHERE cycle_year BETWEEN 1990 AND 2016 AND cycle_year % 2 = 0
GROUP BY ALL
