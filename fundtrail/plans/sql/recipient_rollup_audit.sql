-- uses: recipient_money, first_committees
SELECT m.cycle_year, recipient_id, c.cmte_id IS NOT NULL AS is_committee, candidate_id,
       CASE WHEN candidate_id IS NULL THEN 'dropped' WHEN candidate_id = recipient_id THEN 'own'
            ELSE 'credited' END AS outcome,
       sum(if(way <> 'party', amount, 0))::DECIMAL(28, 2) AS direct_amount,
       sum(if(way = 'party', amount, 0))::DECIMAL(28, 2) AS party_amount
FROM recipient_money m
LEFT JOIN first_committees c ON c.cycle_year = m.cycle_year AND c.cmte_id = m.recipient_id
WHERE way <> 'untraced'
GROUP BY ALL
