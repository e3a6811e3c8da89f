-- uses: routed_transactions
SELECT cycle_year, giver_id AS spender_id, recipient_id, count(*) AS payments,
       sum(amount)::DECIMAL(28, 2) AS amount
FROM routed_transactions
WHERE route IN ('outflow', 'both')
GROUP BY ALL
