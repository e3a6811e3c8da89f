-- uses: transactions, party_committees, party_codes, support_types
SELECT t.*,
       CASE t.source_table WHEN 'pac_gifts' THEN giver.cmte_id IS NOT NULL
                           WHEN 'transfers' THEN code.catcode IS NOT NULL ELSE false END AS from_party,
       t.source_table <> 'pac_gifts' AND taker.cmte_id IS NOT NULL AS to_party,
       CASE WHEN kind.trans_type IS NULL THEN 'other_type'
            WHEN t.source_table = 'transfers' AND t.giver_id IS NULL THEN 'unresolved'
            WHEN t.recipient_id IS NULL OR t.industry IS NULL THEN 'no_key'
            WHEN from_party AND to_party THEN 'both'
            WHEN from_party THEN 'outflow'
            WHEN to_party THEN 'receipt'
            ELSE 'direct' END AS route
FROM transactions t
LEFT JOIN support_types kind ON kind.trans_type = t.trans_type
LEFT JOIN party_codes code ON code.catcode = t.industry
LEFT JOIN party_committees giver ON giver.cycle_year = t.cycle_year AND giver.cmte_id = t.giver_id
LEFT JOIN party_committees taker ON taker.cycle_year = t.cycle_year AND taker.cmte_id = t.recipient_id
