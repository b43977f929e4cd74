WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, truck_id,
           nullif(translate(trim(COLUMNS('loyalty_number|customer_fn|customer_ln'), ' '),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
    FROM truck_customers
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM accounts a JOIN accounts b USING (loyalty_number)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM accounts a JOIN accounts b USING (customer_fn, customer_ln, truck_id)
), reached AS (
    SELECT customer_id, customer_id AS one FROM accounts
    UNION
    SELECT customer_id, other FROM reached JOIN links USING (one)
)
SELECT customer_id, min(one) AS person_id, count(*) AS account_count FROM reached GROUP BY ALL
