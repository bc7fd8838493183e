-- Listing rows whose provider id repeats.
SELECT p.provider_id, p.customer_id, p.last_update_at, p.deleted_at,
  (SELECT count(*) FROM providers q WHERE q.provider_id = p.provider_id) AS occurrences
FROM providers p
WHERE (SELECT count(*) FROM providers q WHERE q.provider_id = p.provider_id) > 1
