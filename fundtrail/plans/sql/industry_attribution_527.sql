-- uses: candidate_527_payments
WITH shares AS (
    SELECT committee_id, industry, amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY committee_id), 0) AS part
    FROM (
        SELECT committee_id, coalesce(upper(industry), 'NAN') AS industry, coalesce(sum(amount), 0) AS amount
        FROM org527_receipts GROUP BY 1, 2
    )
)
SELECT p.candidate_id, coalesce(s.industry, 'untraced') AS industry, sum(p.amount * coalesce(s.part, 1)) AS amount
FROM candidate_527_payments p LEFT JOIN (FROM shares WHERE part IS NOT NULL) s USING (committee_id)
GROUP BY 1, 2
