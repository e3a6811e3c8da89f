-- uses: transactions, support_types
SELECT cycle_year, source_table, type_list, count(*) FILTER (counts) AS row_count,
       sum(if(counts, amount, 0))::DECIMAL(28, 2) AS amount
FROM (
    SELECT cycle_year, source_table, amount,
           unnest(['support', 'oppose', 'loan', 'comparison', 'unfiltered']) AS type_list,
           unnest([supports, trans_type IN ('24A', '24N'), lends, supports AND NOT lends OR trans_type = '20 ', true])
               AS counts
    FROM (
        SELECT *, trans_type IN (FROM support_types) AS supports, trans_type IN ('16C', '16F', '16G', '16H') AS lends
        FROM transactions
    )
)
GROUP BY ALL
