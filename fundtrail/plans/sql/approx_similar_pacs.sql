-- uses: support_types
WITH slates AS (
    SELECT *, count(*) OVER (PARTITION BY cycle_year, pac_id) AS backed
    FROM (
        SELECT DISTINCT cycle_year, pac_id, cid FROM pac_gifts
        WHERE amount > 0 AND pac_id IS NOT NULL AND cid IS NOT NULL AND trans_type IN (FROM support_types)
    )
)
SELECT cycle_year, a.pac_id AS pac_a, b.pac_id AS pac_b, count(*) AS shared_candidates,
       count(*) / (a.backed + b.backed - count(*)) AS jaccard
FROM slates a JOIN slates b USING (cycle_year, cid)
WHERE a.pac_id < b.pac_id AND a.backed >= 3 AND b.backed >= 3
GROUP BY cycle_year, a.pac_id, b.pac_id, a.backed, b.backed
HAVING jaccard >= 0.5
