-- needs: segmentation
-- Listings per tier, best score sum and its tier, per customer.
SELECT customer_id, count(*) AS listings,
       count(*) FILTER (WHERE RFMScore_cat = 'Umut yok') AS tier_1,
       count(*) FILTER (WHERE RFMScore_cat = 'Potansiyeli var') AS tier_2,
       count(*) FILTER (WHERE RFMScore_cat = 'Geleceği parlak') AS tier_3,
       count(*) FILTER (WHERE RFMScore_cat = 'Elit') AS tier_4,
       max(RFMScore_numb) AS best_score_sum,
       CASE WHEN max(RFMScore_numb) BETWEEN 3 AND 4 THEN 'Umut yok'
            WHEN max(RFMScore_numb) BETWEEN 5 AND 7 THEN 'Potansiyeli var'
            WHEN max(RFMScore_numb) BETWEEN 8 AND 10 THEN 'Geleceği parlak'
            WHEN max(RFMScore_numb) BETWEEN 11 AND 12 THEN 'Elit' END AS best_tier
FROM segmentation GROUP BY customer_id
