WITH RECURSIVE
holds AS (
    SELECT DISTINCT trim(customer_unique_id, ' ') AS person, nullif(trim(customer_id, ' '), '') AS account
    FROM raw_customers WHERE person <> ''
),
reaches(person, other) AS (
    SELECT person, person FROM holds
    UNION
    SELECT reaches.person, b.person FROM reaches JOIN holds a ON a.person = other JOIN holds b ON b.account = a.account
)
SELECT reaches.person AS customer_unique_id, min(other) AS group_id, count(DISTINCT other) AS group_persons,
       count(DISTINCT account) AS group_accounts
FROM reaches JOIN holds ON holds.person = other
GROUP BY 1
