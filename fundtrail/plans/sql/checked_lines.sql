-- uses: file_layouts
WITH decoded AS (
    SELECT *, array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_bytes), '..')], '')
                  AS line_text
    FROM bulk_lines
), split AS (
    SELECT *, [
        nullif(if(starts_with(field, '|'),
                  replace(regexp_extract(field, '^\|((?:[^|]|\|\|)*)', 1), '||', '|'),
                  field), '')
        FOR field IN regexp_extract_all(',' || line_text, ', *(\|(?:[^|]|\|\|)*\|?|[^,]*)', 1)
    ] AS f
    FROM decoded
)
SELECT *, CASE WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
               WHEN table_name IS NULL THEN 'unknown_file'
               WHEN len(f) < width THEN 'too_few_fields'
               WHEN len(f) > width THEN 'too_many_fields'
               WHEN NOT regexp_full_match(f[cycle_field], '[0-9]{4}') THEN 'bad_cycle'
               WHEN NOT regexp_full_match(f[amount_field], '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'bad_amount'
               ELSE 'good' END AS verdict
FROM split LEFT JOIN file_layouts USING (file_name)
