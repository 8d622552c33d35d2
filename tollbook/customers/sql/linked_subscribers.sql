WITH RECURSIVE ties AS (
    SELECT customer_id,
           'email ' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tie
    FROM subscribers WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT customer_id, 'payer ' || payer_ref FROM subscribers WHERE trim(payer_ref, ' ') <> ''
), reachable AS (
    SELECT customer_id, customer_id AS relative FROM subscribers
    UNION
    SELECT r.customer_id, far.customer_id
    FROM reachable r JOIN ties near ON near.customer_id = r.relative JOIN ties far USING (tie)
)
SELECT customer_id, household_id, count(*) OVER (PARTITION BY household_id) AS household_size,
       sum(own_charge) OVER (PARTITION BY household_id) AS household_charge
FROM ${subscriber_charges}
JOIN (SELECT customer_id, min(relative) AS household_id FROM reachable GROUP BY ALL) USING (customer_id)
