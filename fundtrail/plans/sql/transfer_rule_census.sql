-- uses: directed_transfers, support_types
SELECT cycle_year,
       ['missing_id', 'filer_is_recipient', 'other_is_recipient', 'other_is_candidacy',
        'other_is_committee', 'filer_is_committee', 'no_match'][rule_no] AS "rule",
       filer_is_donor, count(*) AS transfer_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM directed_transfers
WHERE trans_type IN (FROM support_types)
GROUP BY cycle_year, rule_no, filer_is_donor
