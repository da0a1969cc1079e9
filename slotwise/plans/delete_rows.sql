-- Past slots: deleted unless bookings reference them.
WITH r AS (SELECT availability_id, count(*) AS n FROM bookings GROUP BY availability_id)
SELECT a.id AS availability_id, coalesce(r.n, 0) = 0 AS deleted,
       CASE WHEN coalesce(r.n, 0) > 0 THEN 'referenced' END AS reason,
       CAST(coalesce(r.n, 0) AS BIGINT) AS referencing
FROM availability a LEFT JOIN r ON r.availability_id = a.id
WHERE a.date < DATE '2024-01-15'
