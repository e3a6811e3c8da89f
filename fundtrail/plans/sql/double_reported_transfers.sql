-- uses: resolve_transfers, calendar
WITH dated AS (SELECT * FROM resolve_transfers JOIN calendar USING (trans_date))
SELECT r.row_no, d.row_no AS donor_row_no, cycle_year, donor_id, recip_id, amount,
       (r.filed_day - d.filed_day)::INT AS lag_days
FROM dated r JOIN dated d USING (cycle_year, donor_id, recip_id, amount)
WHERE NOT r.filer_is_donor AND d.filer_is_donor AND abs(r.filed_day - d.filed_day) <= 30
QUALIFY row_number() OVER (PARTITION BY r.row_no ORDER BY abs(r.filed_day - d.filed_day), d.row_no) = 1
