-- uses: directed_transfers, support_types
SELECT row_no, cycle_year, filer_id, other_id, recip_id, trans_date, amount, trans_type, real_code,
       filer_is_donor, donor_id
FROM directed_transfers
WHERE trans_type IN (FROM support_types) AND filer_is_donor IS NOT NULL
