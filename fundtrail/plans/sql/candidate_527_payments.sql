-- uses: groups_by_name
SELECT e.candidate_id, g.committee_id, coalesce(upper(g.industry), 'NAN') AS industry, coalesce(e.amount, 0) AS amount
FROM org527_expenditures e JOIN groups_by_name g ON g.name_key = upper(trim(e.committee_name, ' '))
WHERE e.candidate_id IS NOT NULL AND e.expenditure_code IN ('C10', 'C30', 'R00', 'R10', 'R30', 'R35', 'R50')
