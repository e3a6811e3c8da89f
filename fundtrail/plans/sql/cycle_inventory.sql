SELECT cycle_year,
       count(*) FILTER (kind = 1) AS candidates,
       count(*) FILTER (kind = 2) AS committees,
       count(*) FILTER (kind = 3) AS pac_gifts,
       count(*) FILTER (kind = 4) AS transfers,
       count(*) FILTER (kind = 5) AS individual_gifts,
       cycle_year BETWEEN 1990 AND 2016 AND cycle_year % 2 = 0 AS is_valid,
       count(DISTINCT kind) = 5 AS is_complete
FROM (
    SELECT cycle_year, 1 AS kind FROM candidates
    UNION ALL SELECT cycle_year, 2 FROM committees
    UNION ALL SELECT cycle_year, 3 FROM pac_gifts
    UNION ALL SELECT cycle_year, 4 FROM transfers
    UNION ALL SELECT cycle_year, 5 FROM individual_gifts
)
GROUP BY cycle_year
