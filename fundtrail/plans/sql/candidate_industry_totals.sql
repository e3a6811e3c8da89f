-- uses: recipient_industry_totals, recipient_candidates
SELECT t.cycle_year, r.candidate_id, t.industry, sum(t.amount) AS amount
FROM recipient_industry_totals t
JOIN recipient_candidates r ON r.cycle_year = t.cycle_year AND r.recip_id = t.recipient_id
GROUP BY ALL
