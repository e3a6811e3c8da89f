WITH cells AS (
    SELECT 'candidates' AS source_table, cycle_year, cid AS entity_id, row_no,
           unnest(['fec_cand_id', 'party', 'dist_id_run_for']) AS field_name,
           unnest([fec_cand_id, party, dist_id_run_for]) AS cell
    FROM candidates
    UNION ALL
    SELECT 'committees', cycle_year, cmte_id, row_no, unnest(['recip_id', 'prim_code']), unnest([recip_id, prim_code])
    FROM committees
)
SELECT source_table, cycle_year, entity_id, field_name, count(*) AS value_count,
       list(cell ORDER BY row_no)[1] AS "first_value", list(cell ORDER BY row_no)[2] AS other_value
FROM (SELECT * EXCLUDE (row_no), min(row_no) AS row_no FROM cells WHERE entity_id IS NOT NULL GROUP BY ALL)
GROUP BY source_table, cycle_year, entity_id, field_name
HAVING count(*) > 1
