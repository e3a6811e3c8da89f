-- uses: candidate_gifts, first_candidates
SELECT cycle_year, district,
       sum(if(state = district[1:2], amount, 0))::DECIMAL(28, 2) AS in_state_amount,
       sum(if(state <> district[1:2], amount, 0))::DECIMAL(28, 2) AS out_of_state_amount,
       sum(if(state IS NULL, amount, 0))::DECIMAL(28, 2) AS no_state_amount,
       first(state ORDER BY amount DESC, state) FILTER (state <> district[1:2]) AS top_outside_state
FROM (
    SELECT g.cycle_year, c.dist_id_run_for AS district, nullif(upper(trim(g.state_code, ' ')), '') AS state,
           coalesce(sum(g.amount), 0) AS amount
    FROM candidate_gifts g JOIN first_candidates c ON c.cycle_year = g.cycle_year AND c.cid = g.candidate_id
    WHERE regexp_full_match(c.dist_id_run_for, '[A-Z]{2}[0-9S][0-9]')
    GROUP BY ALL
)
GROUP BY cycle_year, district
