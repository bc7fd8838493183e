-- needs: segmentation
-- Listings per tier.
SELECT RFMScore_cat, count(*) AS listings FROM segmentation GROUP BY RFMScore_cat
