-- needs: satisfaction, segmentation
-- Ratings per tier and month, with the mean rating code.
SELECT t.RFMScore_cat, CAST(date_trunc('month', s.satisfaction_date) AS DATE) AS month,
       count(*) AS ratings, avg(s.value_id) AS mean_rating
FROM satisfaction s
JOIN (SELECT DISTINCT provider_id, customer_id, RFMScore_cat FROM segmentation) t
  ON t.provider_id = s.provider_id AND t.customer_id = s.customer_id
GROUP BY t.RFMScore_cat, CAST(date_trunc('month', s.satisfaction_date) AS DATE)
