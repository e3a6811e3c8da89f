-- uses: first_committees
SELECT r.cycle_year, r.recip_id,
       CASE WHEN starts_with(c.recip_id, 'N') THEN c.recip_id ELSE r.recip_id END AS candidate_id
FROM (
    SELECT cycle_year, cid AS recip_id FROM pac_gifts
    UNION SELECT cycle_year, recip_id FROM transfers
    UNION SELECT cycle_year, recip_id FROM individual_gifts
) r
LEFT JOIN first_committees c ON c.cycle_year = r.cycle_year AND c.cmte_id = r.recip_id
WHERE starts_with(c.recip_id, 'N') OR starts_with(r.recip_id, 'N')
