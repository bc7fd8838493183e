-- needs: segmentation
-- Tier against latest payment status, with the share of the tier.
SELECT s.RFMScore_cat, s.payment_status_id, count(*) AS listings,
       count(*) / max(t.n) AS share
FROM segmentation s
JOIN (SELECT RFMScore_cat, count(*)::DOUBLE AS n FROM segmentation GROUP BY RFMScore_cat) t
  ON t.RFMScore_cat = s.RFMScore_cat
GROUP BY s.RFMScore_cat, s.payment_status_id
