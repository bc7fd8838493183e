-- needs: segmentation
-- Listings per tier whose customer had no touch and no qualifying call in the 90 days before
-- the run date.
WITH recent AS (
  SELECT customer_id FROM (
    SELECT customer_id, created_at FROM customer_notifications
    UNION ALL SELECT customer_id, created_at FROM customer_calls WHERE talk_duration > 20) AS contacts
  WHERE created_at >= DATE '2024-07-15' - INTERVAL 90 DAY AND created_at < DATE '2024-07-15')
SELECT RFMScore_cat, count(*) AS listings, count(*) FILTER (WHERE gap) AS stale_listings,
       count(*) FILTER (WHERE gap) / count(*) AS stale_share
FROM (SELECT RFMScore_cat, customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM recent) AS gap
      FROM segmentation) AS listings
GROUP BY RFMScore_cat
