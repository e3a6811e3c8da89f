-- uses: checked_lines
SELECT file_name, table_name, file_cycle AS cycle_year, count(*) AS line_count,
       sum(octet_length(raw_bytes) + 1)::BIGINT AS byte_count,
       count(*) FILTER (verdict = 'blank') AS blank_lines,
       CASE WHEN table_name IS NOT NULL THEN count(*) FILTER (verdict NOT IN ('blank', 'good')) END AS bad_lines,
       CASE WHEN table_name IS NOT NULL THEN count(*) FILTER (verdict = 'good') END AS good_lines
FROM checked_lines
GROUP BY file_name, table_name, file_cycle
