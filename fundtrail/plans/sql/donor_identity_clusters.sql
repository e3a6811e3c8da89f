-- uses: support_types
WITH RECURSIVE signed AS (
    SELECT DISTINCT contrib_id, upper(trim(contrib, ' ')) AS name_key, zip_code[1:5] AS zip
    FROM individual_gifts
    WHERE trim(contrib_id, ' ') <> '' AND trim(contrib, ' ') <> '' AND regexp_matches(zip_code, '^[0-9]{5}')
), donors AS (
    SELECT contrib_id, coalesce(sum(amount) FILTER (trans_type IN (FROM support_types)), 0) AS amount
    FROM individual_gifts WHERE trim(contrib_id, ' ') <> '' GROUP BY contrib_id
), pairs AS (
    SELECT contrib_id AS one, min(contrib_id) OVER (PARTITION BY name_key, zip) AS other FROM signed
), people(contrib_id, person_id) USING KEY (contrib_id) AS (
    SELECT contrib_id, contrib_id FROM donors
    UNION ALL
    SELECT link.other, min(changed.person_id)
    FROM people changed
    JOIN (FROM pairs UNION SELECT other, one FROM pairs) link ON link.one = changed.contrib_id
    JOIN recurring.people known ON known.contrib_id = link.other AND changed.person_id < known.person_id
    GROUP BY link.other
)
SELECT contrib_id, person_id, count(*) OVER person AS id_count,
       (sum(amount) OVER person)::DECIMAL(28, 2) AS person_amount
FROM people JOIN donors USING (contrib_id)
WINDOW person AS (PARTITION BY person_id)
