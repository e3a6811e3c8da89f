-- uses: first_committees, party_codes
SELECT f.cycle_year, f.cmte_id, f.pac_short, f.party, f.prim_code,
       NOT coalesce(f.prim_code IN (FROM party_codes), false) AS by_later_row
FROM first_committees f
WHERE EXISTS (
    FROM committees c
    WHERE c.cycle_year = f.cycle_year AND c.cmte_id = f.cmte_id AND c.prim_code IN (FROM party_codes)
)
