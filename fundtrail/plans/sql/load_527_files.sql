-- uses: checked_lines
SELECT file_name, f[1] AS committee_id, f[2] AS committee_name, f[3] AS industry
FROM checked_lines WHERE file_name = 'cmtes527.txt' AND verdict = 'good'
UNION ALL BY NAME
SELECT file_name, f[1] AS committee_name, f[2] AS candidate_id, f[3] AS expenditure_code,
       f[4]::DECIMAL(18, 2) AS amount, f[5] AS trans_date, f[6] AS payee, f[7] AS purpose
FROM checked_lines WHERE file_name = 'expends527.txt' AND verdict = 'good'
UNION ALL BY NAME
SELECT file_name, f[1] AS committee_id, f[2] AS industry, f[3]::DECIMAL(18, 2) AS amount, f[4] AS trans_date,
       f[5] AS contributor
FROM checked_lines WHERE file_name = 'rcpts527.txt' AND verdict = 'good'
