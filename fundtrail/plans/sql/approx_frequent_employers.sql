SELECT cycle_year, upper(trim(employer, ' ')) AS employer_key, count(*) AS gifts_estimate
FROM individual_gifts
WHERE trim(employer, ' ') <> ''
GROUP BY 1, 2
QUALIFY 400 * count(*) >= sum(count(*)) OVER (PARTITION BY cycle_year)
