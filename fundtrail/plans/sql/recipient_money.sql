-- uses: routed_transactions, party_committee_ledger, recipient_candidates
SELECT t.cycle_year, t.recipient_id, r.candidate_id, t.amount,
       CASE WHEN t.route = 'direct' THEN t.source_table WHEN l.received <> 0 THEN 'party' ELSE 'untraced' END AS way
FROM routed_transactions t
LEFT JOIN party_committee_ledger l ON l.cycle_year = t.cycle_year AND l.cmte_id = t.giver_id
LEFT JOIN recipient_candidates r ON r.cycle_year = t.cycle_year AND r.recip_id = t.recipient_id
WHERE t.route IN ('direct', 'outflow', 'both')
