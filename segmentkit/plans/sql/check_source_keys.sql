-- Failing rows per key and reference check.
SELECT 'providers' AS table_name, 'repeated_provider_id' AS check_name,
  (SELECT count(*) FROM providers p WHERE (SELECT count(*) FROM providers q WHERE q.provider_id = p.provider_id) > 1) AS failing_rows
UNION ALL SELECT 'providers', 'multi_customer_provider',
  (SELECT count(*) FROM providers p WHERE (SELECT count(DISTINCT customer_id) FROM providers q WHERE q.provider_id = p.provider_id) > 1)
UNION ALL SELECT 'customer_payments', 'missing_payment',
  (SELECT count(*) FROM customer_payments c WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.id = c.payment_id))
UNION ALL SELECT 'customer_payments', 'missing_agreement',
  (SELECT count(*) FROM customer_payments c WHERE c.customer_agreement_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM customer_agreements a WHERE a.id = c.customer_agreement_id))
UNION ALL SELECT 'customer_payments', 'null_customer',
  (SELECT count(*) FROM customer_payments WHERE customer_id IS NULL)
UNION ALL SELECT 'customer_notifications', 'unknown_provider',
  (SELECT count(*) FROM customer_notifications n WHERE n.provider_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = n.provider_id))
UNION ALL SELECT 'customer_notifications', 'unknown_rating',
  (SELECT count(*) FROM customer_notifications n WHERE n.satisfaction_status IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM config c WHERE c.item_type = 'satisfaction_status' AND c.item_id = n.satisfaction_status))
UNION ALL SELECT 'provider_product_price', 'missing_price',
  (SELECT count(*) FROM provider_product_price s WHERE NOT EXISTS (SELECT 1 FROM product_price p WHERE p.id = s.product_price_id))
UNION ALL SELECT 'payments', 'unlinked_payment',
  (SELECT count(*) FROM payments p WHERE NOT EXISTS (SELECT 1 FROM customer_payments c WHERE c.payment_id = p.id))
