WITH RECURSIVE accounts AS ${subscriber_charges},
paths AS (
    SELECT customer_id, own_charge, [customer_id] AS lineage
    FROM accounts
    WHERE parent_id IS NULL OR parent_id = customer_id OR parent_id NOT IN (SELECT customer_id FROM accounts)
    UNION ALL
    SELECT a.customer_id, a.own_charge, list_append(lineage, a.customer_id)
    FROM paths p JOIN accounts a ON a.parent_id = p.customer_id AND a.parent_id <> a.customer_id
), trees AS (
    SELECT customer_id, count(*) AS tree_size, sum(own_charge) AS tree_charge
    FROM (SELECT unnest(lineage) AS customer_id, own_charge FROM paths)
    GROUP BY ALL
)
SELECT customer_id, accounts.own_charge, lineage[1] AS root_id, (len(lineage) - 1)::INTEGER AS depth,
       tree_size, tree_charge
FROM accounts LEFT JOIN paths USING (customer_id) LEFT JOIN trees USING (customer_id)
