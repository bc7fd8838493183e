-- Notifications per customer and calendar day of created_at.
SELECT customer_id, CAST(created_at AS DATE) AS day, count(*) AS touches
FROM customer_notifications GROUP BY customer_id, CAST(created_at AS DATE)
