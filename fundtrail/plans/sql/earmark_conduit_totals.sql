-- uses: candidate_gifts, first_committees
SELECT g.cycle_year, g.other_id AS conduit_id, g.candidate_id, c.pac_short AS conduit_name, count(*) AS gifts,
       count(DISTINCT g.donor) AS donors, coalesce(sum(g.amount), 0)::DECIMAL(28, 2) AS amount
FROM candidate_gifts g
LEFT JOIN first_committees c ON c.cycle_year = g.cycle_year AND c.cmte_id = g.other_id
WHERE g.trans_type = '15E'
GROUP BY ALL
