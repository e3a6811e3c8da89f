SELECT stem || right(cycle_year::VARCHAR, 2) || '.txt' AS file_name, table_name, cycle_year::INT AS file_cycle,
       width, 1 AS cycle_field, amount_field
FROM (
    SELECT *, unnest(range(1990, 2017, 2)) AS cycle_year
    FROM (VALUES ('cands', 'candidates', 12, NULL), ('cmtes', 'committees', 14, NULL), ('pacs', 'pac_gifts', 10, 5),
                 ('pac_other', 'transfers', 24, 12), ('indivs', 'individual_gifts', 23, 10)
    ) AS stems(stem, table_name, width, amount_field)
)
UNION ALL
VALUES ('cmtes527.txt', 'org527_committees', NULL, 3, NULL, NULL),
       ('expends527.txt', 'org527_expenditures', NULL, 7, NULL, 4),
       ('rcpts527.txt', 'org527_receipts', NULL, 5, NULL, 3)
