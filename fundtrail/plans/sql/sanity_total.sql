-- uses: candidate_industry_totals, excluded_codes
SELECT cycle_year, count(DISTINCT candidate_id) AS candidates, sum(amount) AS total_amount,
       sum(if(catcode IS NOT NULL, amount, 0)) AS excluded_amount,
       sum(if(catcode IS NULL, amount, 0)) AS sanity_amount
FROM candidate_industry_totals LEFT JOIN excluded_codes ON catcode = industry
GROUP BY ALL
