-- needs: rfm_segmentation
-- Listings per three-digit code.
SELECT RFMScore, count(*) AS listings FROM rfm_segmentation GROUP BY RFMScore
