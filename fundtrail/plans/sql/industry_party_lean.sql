-- uses: party_industry_report, excluded_codes
SELECT cycle_year, ['industry', 'sector', NULL, 'cycle'][grouping(sector, industry) + 1] AS grain, sector, industry,
       sum(if(party = 'D', amount, 0)) AS d_amount,
       sum(if(party = 'R', amount, 0)) AS r_amount,
       sum(if(party IN ('D', 'R'), 0, amount)) AS other_amount,
       CASE WHEN d_amount + r_amount >= 0.005 THEN d_amount / (d_amount + r_amount) END AS d_share
FROM (
    SELECT cycle_year, party, upper(r.industry) AS industry, amount,
           coalesce((SELECT min(sector) FROM industry_codes WHERE catcode = upper(r.industry)), 'Unknown') AS sector
    FROM party_industry_report r
    WHERE upper(r.industry) NOT IN (FROM excluded_codes)
)
GROUP BY cycle_year, ROLLUP (sector, industry)
