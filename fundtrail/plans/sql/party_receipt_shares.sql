-- uses: routed_transactions
SELECT *, amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY cycle_year, cmte_id), 0) AS receipt_share
FROM (
    SELECT cycle_year, recipient_id AS cmte_id, industry, sum(amount)::DECIMAL(28, 2) AS amount
    FROM routed_transactions
    WHERE route IN ('receipt', 'both')
    GROUP BY ALL
)
