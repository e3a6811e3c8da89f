-- uses: candidate_industry_totals, transactions
WITH cleaned AS (
    SELECT t.cycle_year, t.giver_id, t.recipient_id, t.amount, coalesce(upper(t.industry), 'NAN') AS code,
           CASE t.source_table
               WHEN 'pac_gifts' THEN giver.cmte_id IS NOT NULL
               WHEN 'transfers' THEN coalesce(upper(t.industry), 'NAN') IN (FROM party_codes)
               ELSE false END AS from_party,
           t.source_table <> 'pac_gifts' AND taker.cmte_id IS NOT NULL AS to_party
    FROM transactions t
    LEFT JOIN party_committees giver ON giver.cycle_year = t.cycle_year AND giver.cmte_id = t.giver_id
    LEFT JOIN party_committees taker ON taker.cycle_year = t.cycle_year AND taker.cmte_id = t.recipient_id
    WHERE trim(t.trans_type, ' ') IN (SELECT trim(trans_type, ' ,') FROM support_types)
      AND (t.source_table <> 'transfers' OR t.giver_id IS NOT NULL)
), shares AS (
    SELECT cycle_year, recipient_id AS giver_id, code,
           sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY cycle_year, recipient_id), 0) AS part
    FROM cleaned WHERE to_party GROUP BY cycle_year, recipient_id, code
), terms AS (
    SELECT cycle_year, recipient_id AS recip_id, code, amount::DOUBLE AS amount
    FROM cleaned WHERE NOT from_party AND NOT to_party
    UNION ALL
    SELECT cycle_year, o.recipient_id, s.code, o.amount * s.part
    FROM cleaned o JOIN shares s USING (cycle_year, giver_id) WHERE o.from_party AND s.part IS NOT NULL
), cleaned_totals AS (
    SELECT cycle_year, candidate_id, code AS industry, sum(amount) AS cleaned_amount
    FROM terms JOIN recipient_candidates USING (cycle_year, recip_id) GROUP BY ALL
)
SELECT cycle_year, candidate_id, industry, amount AS strict_amount, cleaned_amount
FROM candidate_industry_totals FULL JOIN cleaned_totals USING (cycle_year, candidate_id, industry)
