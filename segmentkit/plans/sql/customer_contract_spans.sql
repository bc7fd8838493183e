-- Every covered day once; consecutive days share their distance to their rank.
WITH covered AS (
  SELECT DISTINCT customer_id, unnest(generate_series(starts_on, ends_on, INTERVAL 1 DAY))::DATE AS day
  FROM customer_agreement_terms
  WHERE customer_id IS NOT NULL AND ends_on >= starts_on
), runs AS (
  SELECT customer_id, min(day) AS starts_on, max(day) AS ends_on
  FROM (SELECT *, day - (row_number() OVER (PARTITION BY customer_id ORDER BY day))::INTEGER AS island FROM covered)
  GROUP BY customer_id, island
)
SELECT customer_id, starts_on, ends_on,
       (SELECT count(*) FROM customer_agreement_terms t
        WHERE t.customer_id = runs.customer_id AND t.ends_on >= t.starts_on
          AND t.starts_on BETWEEN runs.starts_on AND runs.ends_on) AS terms,
       (starts_on - lag(ends_on) OVER (PARTITION BY customer_id ORDER BY starts_on) - 1)::INTEGER AS gap_days
FROM runs
