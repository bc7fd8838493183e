-- Each customer's agreements on the last day of every month, beside those a month earlier.
WITH months AS (
  SELECT unnest(generate_series(DATE '2020-12-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month
), kept AS (
  SELECT * FROM customer_agreements WHERE deleted_at IS NULL AND customer_id <> 24126
), held AS (
  SELECT month, customer_id, sum(coalesce(price, 0)) AS value
  FROM months CROSS JOIN kept
  WHERE EXISTS (SELECT 1 FROM customer_agreement_terms t
                WHERE t.customer_agreement_id = kept.id AND last_day(month) BETWEEN t.starts_on AND t.ends_on)
  GROUP BY month, customer_id
), since AS (
  SELECT kept.customer_id, min(starts_on) AS since
  FROM kept JOIN customer_agreement_terms t ON t.customer_agreement_id = kept.id
  WHERE ends_on >= starts_on
  GROUP BY kept.customer_id
), pairs AS (
  SELECT coalesce(b.month, (a.month + INTERVAL 1 MONTH)::DATE) AS month, a.value AS before, b.value AS after,
         since < coalesce(b.month, (a.month + INTERVAL 1 MONTH)::DATE) AS known
  FROM held a FULL JOIN held b ON a.customer_id = b.customer_id AND b.month = a.month + INTERVAL 1 MONTH
  JOIN since ON since.customer_id = coalesce(a.customer_id, b.customer_id)
)
SELECT month,
       round(coalesce(sum(before), 0), 2) AS opening_value,
       round(coalesce(sum(after) FILTER (before IS NULL AND NOT known), 0), 2) AS new_value,
       round(coalesce(sum(after) FILTER (before IS NULL AND known), 0), 2) AS returned_value,
       round(coalesce(sum(after - before) FILTER (after > before), 0), 2) AS raised_value,
       round(coalesce(sum(before - after) FILTER (after < before), 0), 2) AS lowered_value,
       round(coalesce(sum(before) FILTER (after IS NULL), 0), 2) AS lost_value,
       round(coalesce(sum(after), 0), 2) AS closing_value,
       count(after) AS customers
FROM (SELECT month FROM months WHERE month > DATE '2020-12-01') LEFT JOIN pairs USING (month)
GROUP BY month
