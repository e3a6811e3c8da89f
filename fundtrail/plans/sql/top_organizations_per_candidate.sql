-- uses: candidate_gifts, first_committees
WITH backing AS (
    SELECT cycle_year, candidate_id, amount AS personal, NULL AS by_pac,
           upper(coalesce(nullif(trim(ult_org, ' '), ''), trim(org_name, ' '))) AS org_key
    FROM candidate_gifts
    UNION ALL
    SELECT g.cycle_year, r.candidate_id, NULL, g.amount, upper(trim(c.ult_org, ' '))
    FROM pac_gifts g
    JOIN recipient_candidates r ON r.cycle_year = g.cycle_year AND r.recip_id = g.cid
    JOIN first_committees c ON c.cycle_year = g.cycle_year AND c.cmte_id = g.pac_id
    WHERE g.trans_type IN (FROM support_types)
), sums AS (
    SELECT cycle_year, candidate_id, org_key,
           coalesce(sum(personal), 0)::DECIMAL(28, 2) AS individual_amount,
           coalesce(sum(by_pac), 0)::DECIMAL(28, 2) AS pac_amount,
           (individual_amount + pac_amount)::DECIMAL(28, 2) AS amount
    FROM backing WHERE org_key <> '' GROUP BY cycle_year, candidate_id, org_key
)
SELECT cycle_year, candidate_id,
       row_number() OVER (PARTITION BY cycle_year, candidate_id ORDER BY amount DESC, org_key)::INT AS place,
       org_key, individual_amount, pac_amount, amount
FROM sums
WHERE amount > 0
QUALIFY place <= 10
