-- Last notification (by id), last qualifying call (by id) and latest login per customer.
WITH ids AS (
  SELECT customer_id FROM customer_notifications
  UNION SELECT customer_id FROM customer_calls WHERE talk_duration > 20
  UNION SELECT customer_id FROM customer_users)
SELECT i.customer_id,
  (SELECT n.created_at FROM customer_notifications n WHERE n.customer_id = i.customer_id
     ORDER BY n.id DESC LIMIT 1) AS last_touch,
  (SELECT c.created_at FROM customer_calls c WHERE c.customer_id = i.customer_id
     AND c.talk_duration > 20 ORDER BY c.id DESC LIMIT 1) AS last_call,
  (SELECT max(u.last_seen_at) FROM customer_users u WHERE u.customer_id = i.customer_id) AS last_seen_at
FROM ids i
