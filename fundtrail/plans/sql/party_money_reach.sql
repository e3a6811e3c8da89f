-- uses: transfer_links, party_committees
WITH RECURSIVE reached(cycle_year, entity_id, hops, nearest_party_id) USING KEY (cycle_year, entity_id) AS (
    SELECT cycle_year, cmte_id, 0, cmte_id FROM party_committees
    UNION ALL
    SELECT r.cycle_year, l.dst, min(r.hops) + 1, min(r.nearest_party_id)
    FROM reached r
    JOIN transfer_links l ON l.cycle_year = r.cycle_year AND l.src = r.entity_id
    ANTI JOIN recurring.reached seen ON seen.cycle_year = l.cycle_year AND seen.entity_id = l.dst
    GROUP BY r.cycle_year, l.dst
)
SELECT * FROM reached
