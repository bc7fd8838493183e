-- Price of each customer's highest-id active agreement.
SELECT customer_id, id AS agreement_id, price FROM (
  SELECT customer_id, id, price,
         row_number() OVER (PARTITION BY customer_id ORDER BY id DESC) AS rn
  FROM customer_agreements WHERE lower(status) = 'active') WHERE rn = 1
