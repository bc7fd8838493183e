-- needs: potentials
-- Eligible listings with floored days since contact, min-max normalised features and the
-- three measures (recency with the table-wide factor, and with each row's own least days).
WITH elig AS (
  SELECT provider_id, customer_id, current_products_price, membership_length,
         coalesce(budget_value, 1.0) AS budget_value, lead_read_gap_min,
         CAST(lead_count AS DOUBLE) AS lead_count, CAST(view_count AS DOUBLE) AS view_count,
         CAST(image_count AS DOUBLE) AS image_count, CAST(video_count AS DOUBLE) AS video_count,
         CAST(discount_count AS DOUBLE) AS discount_count,
         CAST(review_count AS DOUBLE) AS review_count,
         CAST(touch_count AS DOUBLE) AS touch_count, CAST(call_count AS DOUBLE) AS call_count,
         CAST(floor(date_diff('microsecond', last_touch, TIMESTAMP '2024-07-15 00:00:00')
                    / 86400000000.0) AS INTEGER) AS d_touch,
         CAST(floor(date_diff('microsecond', last_call, TIMESTAMP '2024-07-15 00:00:00')
                    / 86400000000.0) AS INTEGER) AS d_call,
         CAST(floor(date_diff('microsecond', last_seen_at, TIMESTAMP '2024-07-15 00:00:00')
                    / 86400000000.0) AS INTEGER) AS d_seen
  FROM potentials
  WHERE (is_promotion IS NULL OR is_promotion <> 1)
    AND current_products_price > 0 AND membership_length > 0),
b AS (
  SELECT min(budget_value) AS lo_budget, max(budget_value) AS hi_budget,
         min(lead_read_gap_min) AS lo_gap, max(lead_read_gap_min) AS hi_gap,
         min(lead_count) AS lo_lead, max(lead_count) AS hi_lead,
         min(view_count) AS lo_view, max(view_count) AS hi_view,
         min(image_count) AS lo_image, max(image_count) AS hi_image,
         min(video_count) AS lo_video, max(video_count) AS hi_video,
         min(discount_count) AS lo_discount, max(discount_count) AS hi_discount,
         min(review_count) AS lo_review, max(review_count) AS hi_review,
         min(touch_count) AS lo_touch, max(touch_count) AS hi_touch,
         min(call_count) AS lo_call, max(call_count) AS hi_call,
         min(d_touch) AS min_d_touch, max(d_touch) AS max_d_touch,
         min(d_call) AS min_d_call, max(d_call) AS max_d_call, min(d_seen) AS min_d_seen
  FROM elig),
n AS (
  SELECT e.provider_id, e.customer_id, e.current_products_price, e.membership_length,
    CASE WHEN hi_budget > lo_budget THEN (budget_value - lo_budget) / (hi_budget - lo_budget) END AS budget_value,
    CASE WHEN hi_gap > lo_gap THEN (lead_read_gap_min - lo_gap) / (hi_gap - lo_gap) END AS lead_read_gap_min,
    CASE WHEN hi_lead > lo_lead THEN (lead_count - lo_lead) / (hi_lead - lo_lead) END AS lead_count,
    CASE WHEN hi_view > lo_view THEN (view_count - lo_view) / (hi_view - lo_view) END AS view_count,
    CASE WHEN hi_image > lo_image THEN (image_count - lo_image) / (hi_image - lo_image) END AS image_count,
    CASE WHEN hi_video > lo_video THEN (video_count - lo_video) / (hi_video - lo_video) END AS video_count,
    CASE WHEN hi_discount > lo_discount THEN (discount_count - lo_discount) / (hi_discount - lo_discount) END AS discount_count,
    CASE WHEN hi_review > lo_review THEN (review_count - lo_review) / (hi_review - lo_review) END AS review_count,
    CASE WHEN hi_touch > lo_touch THEN (touch_count - lo_touch) / (hi_touch - lo_touch) END AS touch_count,
    CASE WHEN hi_call > lo_call THEN (call_count - lo_call) / (hi_call - lo_call) END AS call_count,
    coalesce(d_call, max_d_call) AS days_since_last_call,
    coalesce(d_touch, max_d_touch) AS days_since_last_touch,
    d_seen AS days_since_last_seen,
    CASE WHEN min_d_touch IS NOT NULL AND min_d_call IS NOT NULL AND min_d_seen IS NOT NULL
         THEN least(min_d_touch, min_d_call, min_d_seen) END AS factor
  FROM elig e CROSS JOIN b)
SELECT *,
  current_products_price * budget_value AS Monetary,
  (image_count + video_count + discount_count + review_count + lead_count + view_count
   + CAST(1.5 AS DOUBLE) * (touch_count + call_count)) / CAST(membership_length AS DOUBLE) AS Frequency,
  CAST(factor AS DOUBLE) * lead_read_gap_min AS Recency,
  CAST(least(days_since_last_touch, days_since_last_call, days_since_last_seen) AS DOUBLE)
    * lead_read_gap_min AS RecencyPerRow
FROM n
