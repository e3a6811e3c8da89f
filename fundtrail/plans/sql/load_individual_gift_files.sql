-- uses: checked_lines
SELECT file_name, f[1]::INT AS cycle_year, f[2] AS fec_trans_id, f[3] AS contrib_id, f[4] AS contrib,
       f[5] AS recip_id, f[6] AS org_name, f[7] AS ult_org, coalesce(upper(f[8]), 'NAN') AS real_code,
       f[9] AS trans_date, f[10]::DECIMAL(18, 2) AS amount, f[11] AS street, f[12] AS city, f[13] AS state_code,
       f[14] AS zip_code, f[15] AS recip_code, f[16] AS trans_type, f[17] AS cmte_id, f[18] AS other_id,
       f[19] AS gender, f[20] AS microfilm, f[21] AS occupation, f[22] AS employer, f[23] AS code_source
FROM checked_lines
WHERE table_name = 'individual_gifts' AND verdict = 'good'
