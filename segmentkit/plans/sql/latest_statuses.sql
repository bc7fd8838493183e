-- needs: payment, satisfaction
-- Latest rating per (customer, listing) and latest known payment status per customer.
SELECT 'sat' AS kind, customer_id, provider_id, value AS status FROM (
  SELECT customer_id, provider_id, value,
         row_number() OVER (PARTITION BY customer_id, provider_id
                            ORDER BY satisfaction_date DESC, value_id DESC) AS rn
  FROM satisfaction) WHERE rn = 1
UNION ALL
SELECT 'pay', customer_id, NULL, payment_status_id FROM (
  SELECT customer_id, payment_status_id,
         row_number() OVER (PARTITION BY customer_id ORDER BY payment_id DESC) AS rn
  FROM payment WHERE payment_status_id IS NOT NULL) WHERE rn = 1
