-- Notification count, last touch by id and latest touch time per customer.
SELECT customer_id, count(*) AS touches,
       arg_max(created_at, id) AS last_touch, max(created_at) AS latest_created_at
FROM customer_notifications GROUP BY customer_id
