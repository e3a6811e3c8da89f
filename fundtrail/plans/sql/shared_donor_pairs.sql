-- uses: candidate_gifts
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cycle_year, candidate_id) AS donors
    FROM (SELECT DISTINCT cycle_year, candidate_id, donor FROM candidate_gifts WHERE amount > 0 AND donor IS NOT NULL)
)
SELECT cycle_year, a.candidate_id AS candidate_a, b.candidate_id AS candidate_b, count(*) AS shared_donors,
       a.donors AS donors_a, b.donors AS donors_b, count(*) / (a.donors + b.donors - count(*)) AS jaccard
FROM members a JOIN members b USING (cycle_year, donor)
WHERE a.candidate_id < b.candidate_id
GROUP BY cycle_year, a.candidate_id, b.candidate_id, a.donors, b.donors
HAVING count(*) >= 3
