-- uses: recipient_candidates, support_types
SELECT g.*, r.candidate_id, CASE WHEN trim(g.contrib_id, ' ') <> '' THEN g.contrib_id END AS donor
FROM individual_gifts g JOIN recipient_candidates r USING (cycle_year, recip_id)
WHERE g.trans_type IN (FROM support_types)
