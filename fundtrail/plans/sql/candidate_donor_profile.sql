-- uses: candidate_gifts
WITH backers AS (
    SELECT cycle_year, candidate_id, donor, sum(amount) AS net
    FROM candidate_gifts WHERE donor IS NOT NULL GROUP BY ALL HAVING net > 0
)
SELECT a.cycle_year, a.candidate_id, count(*) AS backers, sum(a.net)::DECIMAL(28, 2) AS amount,
       count(*) FILTER (a.net <= 200) AS small_backers,
       sum(if(a.net <= 200, a.net, 0))::DECIMAL(28, 2) AS small_amount,
       count(b.donor) AS returning_backers,
       list(a.net ORDER BY a.net)[(count(*) + 1) // 2]::DECIMAL(28, 2) AS median_net
FROM backers a
LEFT JOIN backers b ON b.cycle_year = a.cycle_year - 2 AND b.candidate_id = a.candidate_id AND b.donor = a.donor
GROUP BY a.cycle_year, a.candidate_id
