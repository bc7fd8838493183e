-- needs: rfm_segmentation
-- Listings per score sum.
SELECT RFMScore_num, count(*) AS listings FROM rfm_segmentation GROUP BY RFMScore_num
