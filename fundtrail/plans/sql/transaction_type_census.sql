-- uses: transactions, support_types
SELECT *, coalesce(trans_type IN (FROM support_types), false) AS is_support,
       coalesce(trans_type NOT IN (FROM support_types)
                AND translate(upper(trans_type), ' ,', '') IN (SELECT trim(trans_type, ' ,') FROM support_types),
                false) AS near_miss
FROM (
    SELECT source_table, trans_type, count(*) AS row_count, count(*) FILTER (amount < 0) AS negative_rows,
           count(*) - count(recipient_id) AS no_recipient_rows, sum(amount)::DECIMAL(28, 2) AS amount
    FROM transactions
    GROUP BY ALL
)
