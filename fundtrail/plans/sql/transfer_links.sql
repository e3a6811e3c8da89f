-- uses: resolve_transfers
SELECT cycle_year, donor_id AS src, recip_id AS dst, sum(amount) AS amount
FROM resolve_transfers
WHERE amount > 0 AND donor_id <> recip_id
GROUP BY ALL
