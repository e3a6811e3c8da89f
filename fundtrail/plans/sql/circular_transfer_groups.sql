-- uses: transfer_links
WITH RECURSIVE paths(cycle_year, src, dst) AS (
    SELECT cycle_year, src, dst FROM transfer_links
    UNION
    SELECT p.cycle_year, p.src, l.dst
    FROM paths p JOIN transfer_links l ON l.cycle_year = p.cycle_year AND l.src = p.dst
)
SELECT p.cycle_year, p.src AS entity_id, min(p.dst) AS group_id, count(*) AS members,
       sum(l.amount)::DECIMAL(28, 2) AS paid_inside
FROM paths p
JOIN paths back ON back.cycle_year = p.cycle_year AND back.src = p.dst AND back.dst = p.src
LEFT JOIN transfer_links l ON l.cycle_year = p.cycle_year AND l.src = p.src AND l.dst = p.dst
GROUP BY ALL
