-- uses: directed_transfers
SELECT 'pac_gifts' AS source_table, cycle_year, pac_id AS giver_id, cid AS recipient_id,
       coalesce(upper(real_code), 'NAN') AS industry, trans_type, coalesce(amount, 0) AS amount
FROM pac_gifts
UNION ALL
SELECT 'transfers', cycle_year, donor_id, recip_id, real_code, trans_type, coalesce(amount, 0)
FROM directed_transfers
UNION ALL
SELECT 'individual_gifts', cycle_year, NULL, recip_id, coalesce(upper(real_code), 'NAN'), trans_type,
       coalesce(amount, 0)
FROM individual_gifts
