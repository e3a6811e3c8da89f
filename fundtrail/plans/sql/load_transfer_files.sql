-- uses: checked_lines, support_types
WITH people AS (
    SELECT file_cycle, f[3] AS cid, f[2] AS fec_cand_id FROM checked_lines
    WHERE table_name = 'candidates' AND verdict = 'good'
    QUALIFY row_number() OVER (PARTITION BY file_cycle, f[3] ORDER BY line_id) = 1
), fronts AS (
    SELECT file_cycle, f[2] AS cmte_id, f[6] AS beneficiary FROM checked_lines
    WHERE table_name = 'committees' AND verdict = 'good'
    QUALIFY row_number() OVER (PARTITION BY file_cycle, f[2] ORDER BY line_id) = 1
), directed AS (
    SELECT t.file_name, f,
           CASE WHEN f[3] IS NULL OR f[13] IS NULL OR f[15] IS NULL THEN NULL
                WHEN f[13] = f[3] THEN false
                WHEN f[13] = f[15] OR c.fec_cand_id = f[15] OR other.beneficiary = f[13] THEN true
                WHEN filer.beneficiary = f[13] THEN false END AS filer_is_donor
    FROM checked_lines t
    LEFT JOIN people c ON c.file_cycle = t.file_cycle AND c.cid = f[13]
    LEFT JOIN fronts other ON other.file_cycle = t.file_cycle AND other.cmte_id = f[15]
    LEFT JOIN fronts filer ON filer.file_cycle = t.file_cycle AND filer.cmte_id = f[3]
    WHERE table_name = 'transfers' AND verdict = 'good' AND f[22] IN (FROM support_types)
      AND t.file_cycle IN (SELECT file_cycle FROM checked_lines WHERE table_name = 'candidates')
      AND t.file_cycle IN (SELECT file_cycle FROM checked_lines WHERE table_name = 'committees')
)
SELECT file_name, f[1]::INT AS cycle_year, f[2] AS fec_rec_no, f[3] AS filer_id, f[4] AS donor_cmte,
       f[5] AS contrib_lend_trans, f[6] AS city, f[7] AS state_code, f[8] AS zip_code, f[9] AS fec_occ_emp,
       f[10] AS prim_code, f[11] AS trans_date, f[12]::DECIMAL(18, 2) AS amount, f[13] AS recip_id, f[14] AS party,
       f[15] AS other_id, f[16] AS recip_code, f[17] AS recip_prim_code, f[18] AS amend, f[19] AS report_code,
       f[20] AS primary_general, f[21] AS microfilm, f[22] AS trans_type, f[23] AS real_code, f[24] AS code_source,
       filer_is_donor, if(filer_is_donor, f[3], f[15]) AS donor_id
FROM directed
WHERE filer_is_donor IS NOT NULL
