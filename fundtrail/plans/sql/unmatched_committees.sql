-- uses: party_committee_ledger
SELECT cycle_year, cmte_id, ledger_side, (received + spent)::DECIMAL(28, 2) AS amount
FROM party_committee_ledger
WHERE ledger_side <> 'both'
