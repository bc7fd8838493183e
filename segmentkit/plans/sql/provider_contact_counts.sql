-- Notifications and qualifying calls after each distinct listing start of a customer.
WITH s AS (SELECT DISTINCT customer_id, product_started_at FROM providers
           WHERE product_started_at IS NOT NULL)
SELECT s.customer_id, s.product_started_at,
  (SELECT count(*) FROM customer_notifications n WHERE n.customer_id = s.customer_id
     AND n.created_at > s.product_started_at) AS touch_count,
  (SELECT count(*) FROM customer_calls c WHERE c.customer_id = s.customer_id
     AND c.talk_duration > 20 AND c.created_at > s.product_started_at) AS call_count
FROM s
