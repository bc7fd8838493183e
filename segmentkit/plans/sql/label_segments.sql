-- needs: rfm_segmentation
-- Named scores, tier of the sum and the run date.
SELECT provider_id, customer_id, CAST(RFMScore AS INTEGER) AS RFMScore,
  CASE WHEN RFMScore_num BETWEEN 3 AND 4 THEN 'Umut yok'
       WHEN RFMScore_num BETWEEN 5 AND 7 THEN 'Potansiyeli var'
       WHEN RFMScore_num BETWEEN 8 AND 10 THEN 'Geleceği parlak'
       WHEN RFMScore_num BETWEEN 11 AND 12 THEN 'Elit' END AS RFMScore_cat,
  satisfaction_status, payment_status_id, RFMScore_num AS RFMScore_numb,
  CASE R_Quartile WHEN 1 THEN 'Haber Yok' WHEN 2 THEN 'Gönlümüzdeler'
                  WHEN 3 THEN 'İletişimdeyiz' WHEN 4 THEN 'Tazecik' END AS Recency,
  CASE F_Quartile WHEN 1 THEN 'Nadiren' WHEN 2 THEN 'Arada Sırada'
                  WHEN 3 THEN 'Mükerrer' WHEN 4 THEN 'Sürekli' END AS Frequency,
  CASE M_Quartile WHEN 1 THEN 'Bronze' WHEN 2 THEN 'Silver'
                  WHEN 3 THEN 'Gold' WHEN 4 THEN 'Platinum' END AS Monetary,
  DATE '2024-07-15' AS date
FROM rfm_segmentation
