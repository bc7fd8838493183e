-- needs: potentials
-- Minima of the floored days since contact over eligible listings, and their least.
WITH d AS (
  SELECT CAST(floor(date_diff('microsecond', last_touch, TIMESTAMP '2024-07-15 00:00:00') / 86400000000.0) AS INTEGER) AS t,
         CAST(floor(date_diff('microsecond', last_call, TIMESTAMP '2024-07-15 00:00:00') / 86400000000.0) AS INTEGER) AS c,
         CAST(floor(date_diff('microsecond', last_seen_at, TIMESTAMP '2024-07-15 00:00:00') / 86400000000.0) AS INTEGER) AS s
  FROM potentials
  WHERE (is_promotion IS NULL OR is_promotion <> 1) AND current_products_price > 0 AND membership_length > 0)
SELECT min(t) AS min_days_touch, min(c) AS min_days_call, min(s) AS min_days_seen,
       CASE WHEN min(t) IS NULL OR min(c) IS NULL OR min(s) IS NULL THEN NULL
            ELSE least(min(t), min(c), min(s)) END AS factor
FROM d
