-- uses: direct_totals, pass_through_totals
SELECT cycle_year, recipient_id, industry, sum(amount) AS amount
FROM (
    SELECT cycle_year, recipient_id, industry, amount::DOUBLE AS amount FROM direct_totals
    UNION ALL
    SELECT cycle_year, recipient_id, industry, amount FROM pass_through_totals
)
GROUP BY ALL
