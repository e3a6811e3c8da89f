-- uses: party_outflows, party_receipt_shares
SELECT cycle_year, cmte_id,
       CASE WHEN paid IS NULL THEN 'only_receives' WHEN got IS NULL THEN 'only_spends' ELSE 'both' END AS ledger_side,
       coalesce(got, 0)::DECIMAL(28, 2) AS received,
       coalesce(paid, 0)::DECIMAL(28, 2) AS spent,
       (received - spent)::DECIMAL(28, 2) AS balance,
       if(received = 0, spent, 0)::DECIMAL(28, 2) AS unattributed
FROM (SELECT cycle_year, cmte_id, sum(amount) AS got FROM party_receipt_shares GROUP BY ALL)
FULL JOIN (SELECT cycle_year, spender_id AS cmte_id, sum(amount) AS paid FROM party_outflows GROUP BY ALL)
USING (cycle_year, cmte_id)
