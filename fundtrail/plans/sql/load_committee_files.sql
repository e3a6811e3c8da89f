-- uses: checked_lines
SELECT file_name, f[1]::INT AS cycle_year, f[2] AS cmte_id, f[3] AS pac_short, f[4] AS affiliate, f[5] AS ult_org,
       f[6] AS recip_id, f[7] AS recip_code, f[8] AS fec_cand_id, f[9] AS party, f[10] AS prim_code,
       f[11] AS code_source, f[12] AS is_sensitive, f[13] AS is_foreign, f[14] AS is_active
FROM checked_lines
WHERE table_name = 'committees' AND verdict = 'good'
QUALIFY row_number() OVER (PARTITION BY file_name, f[2] ORDER BY line_id) = 1
