-- needs: potentials
-- Minimum, maximum and non-missing count of each normalised feature over eligible listings.
WITH e AS (
  SELECT CAST(coalesce(budget_value, 1.0) AS DOUBLE) AS budget_value, lead_read_gap_min,
         CAST(lead_count AS DOUBLE) AS lead_count, CAST(view_count AS DOUBLE) AS view_count,
         CAST(image_count AS DOUBLE) AS image_count, CAST(video_count AS DOUBLE) AS video_count,
         CAST(discount_count AS DOUBLE) AS discount_count, CAST(review_count AS DOUBLE) AS review_count,
         CAST(touch_count AS DOUBLE) AS touch_count, CAST(call_count AS DOUBLE) AS call_count
  FROM potentials
  WHERE (is_promotion IS NULL OR is_promotion <> 1) AND current_products_price > 0 AND membership_length > 0)
SELECT 'budget_value' AS feature, min(budget_value) AS min_value, max(budget_value) AS max_value,
       count(budget_value) AS present FROM e
UNION ALL SELECT 'lead_read_gap_min', min(lead_read_gap_min), max(lead_read_gap_min), count(lead_read_gap_min) FROM e
UNION ALL SELECT 'lead_count', min(lead_count), max(lead_count), count(lead_count) FROM e
UNION ALL SELECT 'view_count', min(view_count), max(view_count), count(view_count) FROM e
UNION ALL SELECT 'image_count', min(image_count), max(image_count), count(image_count) FROM e
UNION ALL SELECT 'video_count', min(video_count), max(video_count), count(video_count) FROM e
UNION ALL SELECT 'discount_count', min(discount_count), max(discount_count), count(discount_count) FROM e
UNION ALL SELECT 'review_count', min(review_count), max(review_count), count(review_count) FROM e
UNION ALL SELECT 'touch_count', min(touch_count), max(touch_count), count(touch_count) FROM e
UNION ALL SELECT 'call_count', min(call_count), max(call_count), count(call_count) FROM e
