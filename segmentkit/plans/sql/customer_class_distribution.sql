-- needs: segmentation
-- Listings per label triple.
SELECT Recency || '-' || Frequency || '-' || Monetary AS customer_class, Recency, Frequency,
       Monetary, count(*) AS listings
FROM segmentation GROUP BY Recency, Frequency, Monetary
