-- uses: first_candidates, first_committees
SELECT *, CASE WHEN filer_is_donor THEN filer_id WHEN NOT filer_is_donor THEN other_id END AS donor_id
FROM (
    SELECT t.*,
           CASE WHEN t.filer_id IS NULL OR t.recip_id IS NULL OR t.other_id IS NULL THEN 1
                WHEN t.recip_id = t.filer_id THEN 2
                WHEN t.recip_id = t.other_id THEN 3
                WHEN c.fec_cand_id = t.other_id THEN 4
                WHEN o.recip_id = t.recip_id THEN 5
                WHEN f.recip_id = t.recip_id THEN 6
                ELSE 7 END AS rule_no,
           [NULL, false, true, true, true, false, NULL][rule_no] AS filer_is_donor
    FROM transfers t
    LEFT JOIN first_candidates c ON c.cycle_year = t.cycle_year AND c.cid = t.recip_id
    LEFT JOIN first_committees o ON o.cycle_year = t.cycle_year AND o.cmte_id = t.other_id
    LEFT JOIN first_committees f ON f.cycle_year = t.cycle_year AND f.cmte_id = t.filer_id
)
