WITH used(source_table, field_name, cycle_year, ref_id, amount) AS (
    SELECT 'pac_gifts', 'pac_id', cycle_year, pac_id, amount FROM pac_gifts
    UNION ALL SELECT 'pac_gifts', 'cid', cycle_year, cid, amount FROM pac_gifts
    UNION ALL SELECT 'transfers', 'filer_id', cycle_year, filer_id, amount FROM transfers
    UNION ALL SELECT 'transfers', 'recip_id', cycle_year, recip_id, amount FROM transfers
    UNION ALL SELECT 'individual_gifts', 'recip_id', cycle_year, recip_id, amount FROM individual_gifts
), known AS (
    SELECT cycle_year, cid AS ref_id FROM candidates UNION SELECT cycle_year, cmte_id FROM committees
)
SELECT source_table, field_name, cycle_year, ref_id, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       coalesce(ref_id IN (SELECT ref_id FROM known), false) AS in_other_cycle
FROM used ANTI JOIN known USING (cycle_year, ref_id)
GROUP BY source_table, field_name, cycle_year, ref_id
