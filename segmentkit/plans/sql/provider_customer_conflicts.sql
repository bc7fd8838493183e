-- needs: payment
-- Listings the payment extract ties to several customers.
SELECT provider_id, count(DISTINCT customer_id) AS customer_count, count(*) AS payment_rows
FROM payment WHERE provider_id IS NOT NULL
GROUP BY provider_id HAVING count(DISTINCT customer_id) > 1
