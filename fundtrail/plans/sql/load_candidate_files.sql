-- uses: checked_lines
SELECT DISTINCT file_name, f[1]::INT AS cycle_year, f[2] AS fec_cand_id, f[3] AS cid, f[4] AS first_last_p,
       f[5] AS party, f[6] AS dist_id_run_for, f[7] AS dist_id_curr, f[8] AS curr_cand, f[9] AS cycle_cand,
       f[10] AS incumbency, f[11] AS recip_code, f[12] AS no_pacs
FROM checked_lines
WHERE table_name = 'candidates' AND verdict = 'good'
