-- uses: recipient_money, candidate_industry_totals
SELECT cycle_year, candidate_id,
       sum(if(way = 'individual_gifts', amount, 0))::DECIMAL(28, 2) AS individual_amount,
       sum(if(way = 'pac_gifts', amount, 0))::DECIMAL(28, 2) AS pac_amount,
       sum(if(way = 'transfers', amount, 0))::DECIMAL(28, 2) AS transfer_amount,
       sum(if(way = 'party', amount, 0))::DECIMAL(28, 2) AS party_amount,
       sum(if(way = 'untraced', amount, 0))::DECIMAL(28, 2) AS untraced_amount,
       sum(if(way <> 'untraced', amount, 0))::DECIMAL(28, 2) AS amount
FROM recipient_money SEMI JOIN candidate_industry_totals USING (cycle_year, candidate_id)
GROUP BY ALL
