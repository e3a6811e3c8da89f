SELECT id_kind, entity_id, min(cycle_year) AS first_cycle, max(cycle_year) AS last_cycle,
       count(DISTINCT cycle_year) AS cycles, list(title ORDER BY cycle_year DESC, row_no)[1] AS latest_name
FROM (
    SELECT 'candidate' AS id_kind, cid AS entity_id, cycle_year, row_no, first_last_p AS title FROM candidates
    UNION ALL
    SELECT 'committee', cmte_id, cycle_year, row_no, pac_short FROM committees
)
WHERE cycle_year >= 1990 AND entity_id IS NOT NULL
GROUP BY id_kind, entity_id
