-- Known customers with sessions: number of visits.
SELECT customer_id,
       CAST(count(*) AS BIGINT) AS nb_sessions
FROM web_sessions
WHERE customer_id IN (SELECT customer_id FROM shoppers)
GROUP BY customer_id
