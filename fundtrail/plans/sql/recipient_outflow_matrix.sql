-- uses: party_outflows
SELECT cycle_year, recipient_id,
       list(spender_id ORDER BY spender_id) AS spender_ids,
       list(o.amount ORDER BY spender_id) AS amounts,
       sum(o.amount)::DECIMAL(28, 2) AS amount,
       first(spender_id ORDER BY o.amount DESC, spender_id) AS top_spender_id
FROM party_outflows o
GROUP BY cycle_year, recipient_id
