SELECT *, upper(trim(committee_name, ' ')) AS name_key
FROM org527_committees
WHERE trim(committee_name, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY upper(trim(committee_name, ' ')) ORDER BY row_no) = 1
