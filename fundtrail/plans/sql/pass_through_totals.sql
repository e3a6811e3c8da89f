-- uses: party_outflows, party_receipt_shares
SELECT o.cycle_year, o.recipient_id, s.industry, count(*) AS spenders, sum(o.amount * s.receipt_share) AS amount
FROM party_outflows o
JOIN party_receipt_shares s ON s.cycle_year = o.cycle_year AND s.cmte_id = o.spender_id
WHERE s.receipt_share IS NOT NULL
GROUP BY ALL
