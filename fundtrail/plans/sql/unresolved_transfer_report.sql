-- uses: directed_transfers, support_types
SELECT cycle_year, count(*) AS transfer_count,
       count(*) FILTER (rule_no = 1) AS missing_id_count,
       count(*) FILTER (rule_no IN (1, 7)) AS unknown_count,
       100 * unknown_count / transfer_count AS unknown_percent,
       coalesce(sum(amount) FILTER (rule_no IN (1, 7)), 0)::DECIMAL(28, 2) AS unknown_amount
FROM directed_transfers
WHERE trans_type IN (FROM support_types)
GROUP BY cycle_year
