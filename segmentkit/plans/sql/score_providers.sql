-- needs: potentials, payment, satisfaction, scored_listing_measures, latest_statuses
-- Quartile scores of every eligible listing.
WITH q AS (
  SELECT quantile_cont(Recency, 0.25) AS r1, quantile_cont(Recency, 0.5) AS r2,
         quantile_cont(Recency, 0.75) AS r3,
         quantile_cont(Frequency, 0.25) AS f1, quantile_cont(Frequency, 0.5) AS f2,
         quantile_cont(Frequency, 0.75) AS f3,
         quantile_cont(Monetary, 0.25) AS m1, quantile_cont(Monetary, 0.5) AS m2,
         quantile_cont(Monetary, 0.75) AS m3
  FROM scored_listing_measures),
s AS (
  SELECT m.provider_id, m.customer_id, m.Recency, m.Monetary, m.Frequency,
    CASE WHEN Recency <= r1 THEN 4 WHEN Recency <= r2 THEN 3 WHEN Recency <= r3 THEN 2 ELSE 1 END AS R_Quartile,
    CASE WHEN Frequency <= f1 THEN 1 WHEN Frequency <= f2 THEN 2 WHEN Frequency <= f3 THEN 3 ELSE 4 END AS F_Quartile,
    CASE WHEN Monetary <= m1 THEN 1 WHEN Monetary <= m2 THEN 2 WHEN Monetary <= m3 THEN 3 ELSE 4 END AS M_Quartile
  FROM scored_listing_measures m CROSS JOIN q)
SELECT s.provider_id, s.customer_id,
       (SELECT status FROM latest_statuses l WHERE l.kind = 'sat' AND l.customer_id = s.customer_id
          AND l.provider_id = s.provider_id) AS satisfaction_status,
       (SELECT status FROM latest_statuses l WHERE l.kind = 'pay'
          AND l.customer_id = s.customer_id) AS payment_status_id,
       Recency, Monetary, Frequency,
       CAST(R_Quartile AS INTEGER) AS R_Quartile, CAST(F_Quartile AS INTEGER) AS F_Quartile,
       CAST(M_Quartile AS INTEGER) AS M_Quartile,
       CAST(R_Quartile AS VARCHAR) || CAST(F_Quartile AS VARCHAR) || CAST(M_Quartile AS VARCHAR) AS RFMScore,
       CAST(R_Quartile + F_Quartile + M_Quartile AS INTEGER) AS RFMScore_num
FROM s
