-- Every subscriber with the sum of their own charges.
SELECT subscribers.*, coalesce(charge, 0) AS own_charge
FROM subscribers LEFT JOIN (SELECT customer_id, sum(charge) AS charge FROM usage_facts GROUP BY ALL) USING (customer_id)
