-- Every month in which a customer has a covered day, once.
WITH active AS (
  SELECT DISTINCT customer_id,
         unnest(generate_series(date_trunc('month', starts_on), least(ends_on, DATE '2024-06-30'), INTERVAL 1 MONTH))::DATE AS month
  FROM customer_agreement_terms
  WHERE customer_id IS NOT NULL AND ends_on >= starts_on
), joined AS (
  SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id
), cohorts AS (
  SELECT cohort_month, count(*) AS customers FROM joined GROUP BY cohort_month
), grid AS (
  SELECT cohort_month, customers,
         unnest(generate_series(cohort_month, DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month
  FROM cohorts
), counted AS (
  SELECT cohort_month, month, count(*) AS retained FROM active JOIN joined USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, customers,
       coalesce(retained, 0) AS retained, coalesce(retained, 0) / customers AS share
FROM grid LEFT JOIN counted USING (cohort_month, month)
