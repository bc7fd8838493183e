-- needs: potentials, scored_listing_measures
-- Exact interpolated quartiles of each measure.
SELECT 'Recency' AS measure, quantile_cont(Recency, 0.25) AS q25, quantile_cont(Recency, 0.5) AS q50,
       quantile_cont(Recency, 0.75) AS q75, count(Recency) AS present FROM scored_listing_measures
UNION ALL
SELECT 'Frequency', quantile_cont(Frequency, 0.25), quantile_cont(Frequency, 0.5),
       quantile_cont(Frequency, 0.75), count(Frequency) FROM scored_listing_measures
UNION ALL
SELECT 'Monetary', quantile_cont(Monetary, 0.25), quantile_cont(Monetary, 0.5),
       quantile_cont(Monetary, 0.75), count(Monetary) FROM scored_listing_measures
