-- uses: checked_lines
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
       len(f)::INT AS field_count, verdict AS reason, line_text
FROM checked_lines
QUALIFY verdict NOT IN ('blank', 'unknown_file', 'good')
