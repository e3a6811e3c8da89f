-- uses: resolve_transfers, recipient_candidates, calendar
SELECT cycle_year, candidate_id, count(*) AS transfer_count, sum(amount)::DECIMAL(28, 2) AS transfer_amount,
       count(*) FILTER (also_gift) AS overlap_count, sum(if(also_gift, amount, 0))::DECIMAL(28, 2) AS overlap_amount
FROM (
    SELECT t.cycle_year, r.candidate_id, coalesce(t.amount, 0) AS amount,
           EXISTS (
               FROM pac_gifts g JOIN calendar given USING (trans_date)
               WHERE g.trans_type IN (FROM support_types) AND g.cycle_year = t.cycle_year AND g.pac_id = t.donor_id
                 AND g.cid = r.candidate_id AND g.amount = t.amount AND abs(given.filed_day - sent.filed_day) <= 30
           ) AS also_gift
    FROM resolve_transfers t
    JOIN recipient_candidates r USING (cycle_year, recip_id)
    LEFT JOIN calendar sent USING (trans_date)
)
GROUP BY ALL
