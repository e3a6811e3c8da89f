-- uses: support_types, calendar
WITH dated AS (
    SELECT *, trans_type IN ('21Y', '22Y', '22Z', '23Y') AS refunds
    FROM individual_gifts LEFT JOIN calendar USING (trans_date)
    WHERE trans_type IN (FROM support_types)
)
SELECT r.row_no, r.cycle_year, r.amount, g.row_no AS gift_row_no, g.amount AS gift_amount,
       (r.filed_day - g.filed_day)::INT AS days_after
FROM (FROM dated WHERE refunds AND amount < 0) r
LEFT JOIN (FROM dated WHERE NOT refunds AND amount > 0 AND trim(contrib_id, ' ') <> '') g
  ON g.cycle_year = r.cycle_year AND g.contrib_id = r.contrib_id AND g.recip_id = r.recip_id
 AND g.filed_day <= r.filed_day
QUALIFY row_number() OVER (PARTITION BY r.row_no ORDER BY g.filed_day DESC, g.row_no DESC) = 1
