-- needs: payment, segmentation
-- Payment punctuality per tier.
SELECT t.RFMScore_cat, count(*) AS payments, count(p.payment_delay) AS with_delay,
       count(*) FILTER (WHERE p.payment_delay > 0) AS late, avg(p.payment_delay) AS avg_delay
FROM payment p
JOIN (SELECT DISTINCT provider_id, customer_id, RFMScore_cat FROM segmentation) t
  ON t.provider_id = p.provider_id AND t.customer_id = p.customer_id
GROUP BY t.RFMScore_cat
