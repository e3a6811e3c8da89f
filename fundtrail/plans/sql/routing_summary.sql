-- uses: routed_transactions
SELECT cycle_year, source_table, route, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM routed_transactions
GROUP BY ALL
