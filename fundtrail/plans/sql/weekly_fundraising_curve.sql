-- uses: candidate_gifts, calendar
SELECT *, (sum(amount) OVER weeks)::DECIMAL(28, 2) AS running_amount,
       (sum(amount) OVER (weeks RANGE INTERVAL 21 DAYS PRECEDING))::DECIMAL(28, 2) AS four_week_amount
FROM (
    SELECT cycle_year, candidate_id, date_trunc('week', filed_day)::DATE AS week_start, count(*) AS gifts,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM candidate_gifts JOIN calendar USING (trans_date)
    GROUP BY ALL
)
WINDOW weeks AS (PARTITION BY cycle_year, candidate_id ORDER BY week_start)
