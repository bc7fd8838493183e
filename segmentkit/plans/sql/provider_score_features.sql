-- needs: potentials, payment, satisfaction, scored_listing_measures, latest_statuses
-- The scoring feature table with statuses attached.
SELECT s.provider_id, s.customer_id, lead_count, view_count, image_count, video_count,
       discount_count, review_count, touch_count, call_count, membership_length, budget_value,
       current_products_price, lead_read_gap_min, days_since_last_call, days_since_last_touch,
       days_since_last_seen,
       (SELECT status FROM latest_statuses l WHERE l.kind = 'sat' AND l.customer_id = s.customer_id
          AND l.provider_id = s.provider_id) AS satisfaction_status,
       (SELECT status FROM latest_statuses l WHERE l.kind = 'pay'
          AND l.customer_id = s.customer_id) AS payment_status_id
FROM scored_listing_measures s
