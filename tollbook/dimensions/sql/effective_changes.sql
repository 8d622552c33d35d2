-- Of a customer's changes at each instant, the one that counts.
SELECT *
FROM subscriber_updates
WHERE changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
