-- uses: checked_lines, support_types
SELECT file_name, f[1]::INT AS cycle_year, f[2] AS fec_rec_no, f[3] AS pac_id, f[4] AS cid,
       f[5]::DECIMAL(18, 2) AS amount, f[6] AS trans_date, coalesce(upper(f[7]), 'NAN') AS real_code,
       f[8] AS trans_type, f[9] AS direct_indirect, f[10] AS fec_cand_id
FROM checked_lines
WHERE table_name = 'pac_gifts' AND verdict = 'good' AND f[8] IN (FROM support_types)
