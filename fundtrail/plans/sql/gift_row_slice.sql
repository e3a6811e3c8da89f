-- uses: support_types
SELECT row_no, cycle_year, row_position, fec_trans_id, recip_id, coalesce(upper(real_code), 'NAN') AS real_code,
       trans_type, amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY cycle_year ORDER BY row_no) AS row_position,
           count(*) OVER (PARTITION BY cycle_year) // 10 + 1 AS chunk
    FROM individual_gifts
)
WHERE row_position > 3 * chunk AND row_position <= 4 * chunk AND trans_type IN (FROM support_types)
