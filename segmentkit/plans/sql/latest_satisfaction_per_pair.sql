-- needs: satisfaction
-- Latest rating of each customer-listing pair (ties: higher code).
SELECT customer_id, provider_id, satisfaction_date, value, value_id FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, provider_id
                               ORDER BY satisfaction_date DESC, value_id DESC) AS rn
  FROM satisfaction) WHERE rn = 1
