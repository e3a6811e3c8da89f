-- uses: routed_transactions
SELECT cycle_year, recipient_id, industry,
       sum(if(source_table = 'pac_gifts', amount, 0))::DECIMAL(28, 2) AS pac_amount,
       sum(if(source_table = 'transfers', amount, 0))::DECIMAL(28, 2) AS transfer_amount,
       sum(if(source_table = 'individual_gifts', amount, 0))::DECIMAL(28, 2) AS individual_amount,
       sum(amount)::DECIMAL(28, 2) AS amount
FROM routed_transactions
WHERE route = 'direct'
GROUP BY ALL
