-- uses: candidate_funding_mix, first_candidates
SELECT cycle_year, district, count(*) AS candidates, sum(money)::DECIMAL(28, 2) AS amount,
       sum(if(incumbency = 'I', money, 0))::DECIMAL(28, 2) AS incumbent_amount,
       list(cid ORDER BY money DESC, cid)[1] AS leader_id,
       list(cid ORDER BY money DESC, cid)[2] AS runner_up_id,
       (max(money) - list(money ORDER BY money DESC)[2])::DECIMAL(28, 2) AS gap
FROM (
    SELECT c.cycle_year, c.cid, c.dist_id_run_for AS district, c.incumbency, coalesce(m.amount, 0) AS money
    FROM first_candidates c
    LEFT JOIN candidate_funding_mix m ON m.cycle_year = c.cycle_year AND m.candidate_id = c.cid
)
WHERE trim(district, ' ') <> ''
GROUP BY cycle_year, district
