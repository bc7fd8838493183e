-- Call totals and the last qualifying call by id per customer.
SELECT customer_id, count(*) AS calls,
       count(*) FILTER (WHERE talk_duration > 20) AS qualifying_calls,
       arg_max(created_at, id) FILTER (WHERE talk_duration > 20) AS last_call,
       coalesce(sum(talk_duration), 0) AS talk_seconds
FROM customer_calls GROUP BY customer_id
