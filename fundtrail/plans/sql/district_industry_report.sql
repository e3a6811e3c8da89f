-- uses: candidate_industry_totals, first_candidates
SELECT t.cycle_year, c.dist_id_run_for AS district, industry, count(*) AS candidates, sum(amount) AS amount
FROM candidate_industry_totals t
LEFT JOIN first_candidates c ON c.cycle_year = t.cycle_year AND c.cid = t.candidate_id
GROUP BY ALL
