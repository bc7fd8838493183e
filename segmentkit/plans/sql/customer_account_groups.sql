-- Customers linked through shared listings: smallest customer id of the connected group.
WITH RECURSIVE links AS (
  SELECT DISTINCT customer_id, provider_id FROM (
    SELECT customer_id, provider_id FROM providers
    UNION ALL SELECT customer_id, provider_id FROM customer_payments)
  WHERE customer_id IS NOT NULL AND provider_id IS NOT NULL),
nodes AS (
  SELECT customer_id FROM providers WHERE customer_id IS NOT NULL
  UNION SELECT customer_id FROM customer_payments WHERE customer_id IS NOT NULL),
pairs AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
  FROM links a JOIN links b ON a.provider_id = b.provider_id),
reach(src, dst) AS (
  SELECT customer_id, customer_id FROM nodes
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst),
groups AS (SELECT src AS customer_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
