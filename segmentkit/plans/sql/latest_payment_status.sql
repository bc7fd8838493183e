-- needs: payment
-- Status of each customer's highest payment id among rows with a known status.
SELECT customer_id, payment_id, payment_status_id FROM (
  SELECT customer_id, payment_id, payment_status_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY payment_id DESC) AS rn
  FROM payment WHERE payment_status_id IS NOT NULL) WHERE rn = 1
