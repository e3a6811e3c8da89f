-- uses: candidate_industry_totals, party_committee_ledger, recipient_rollup_audit
SELECT cycle_year,
       coalesce(direct.amount, 0)::DECIMAL(28, 2) AS direct_amount,
       coalesce(ledger.spent, 0)::DECIMAL(28, 2) AS outflow_amount,
       coalesce(ledger.received, 0)::DECIMAL(28, 2) AS receipt_amount,
       coalesce(ledger.unattributed, 0)::DECIMAL(28, 2) AS unattributed_amount,
       coalesce(everyone.amount, 0) AS total_before,
       coalesce(dropped.amount, 0)::DECIMAL(28, 2) AS dropped_amount,
       coalesce(credited.amount, 0) AS total_after
FROM (SELECT DISTINCT cycle_year FROM transactions)
LEFT JOIN (SELECT cycle_year, sum(amount) AS amount FROM direct_totals GROUP BY ALL) direct USING (cycle_year)
LEFT JOIN (
    SELECT cycle_year, sum(spent) AS spent, sum(received) AS received, sum(unattributed) AS unattributed
    FROM party_committee_ledger GROUP BY ALL
) ledger USING (cycle_year)
LEFT JOIN (
    SELECT cycle_year, sum(amount) AS amount FROM recipient_industry_totals GROUP BY ALL
) everyone USING (cycle_year)
LEFT JOIN (
    SELECT cycle_year, sum(direct_amount + party_amount) AS amount
    FROM recipient_rollup_audit WHERE outcome = 'dropped' GROUP BY ALL
) dropped USING (cycle_year)
LEFT JOIN (
    SELECT cycle_year, sum(amount) AS amount FROM candidate_industry_totals GROUP BY ALL
) credited USING (cycle_year)
