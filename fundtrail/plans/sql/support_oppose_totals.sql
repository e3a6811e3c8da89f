-- uses: transactions, support_types
SELECT cycle_year, recipient_id,
       sum(if(trans_type IN ('24A', '24N'), 0, amount))::DECIMAL(28, 2) AS support_amount,
       sum(if(trans_type IN ('24A', '24N'), amount, 0))::DECIMAL(28, 2) AS oppose_amount,
       (support_amount - oppose_amount)::DECIMAL(28, 2) AS net_amount
FROM transactions
WHERE recipient_id IS NOT NULL AND (trans_type IN ('24A', '24N') OR trans_type IN (FROM support_types))
GROUP BY cycle_year, recipient_id
