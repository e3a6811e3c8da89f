-- uses: candidate_527_payments
SELECT candidate_id, industry, count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS amount
FROM candidate_527_payments
GROUP BY ALL
