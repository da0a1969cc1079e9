-- Per day, counts of confirmed bookings by work status.
WITH d AS (
  SELECT b.status,
         CASE WHEN b.availability_id IS NULL THEN CAST(b.created_at AS DATE) ELSE a.date END AS day
  FROM bookings b LEFT JOIN availability a ON a.id = b.availability_id
  WHERE b.booking_status = 'confirmed'
)
SELECT day, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE status = 'in_progress') AS BIGINT) AS in_progress,
       CAST(count(*) FILTER (WHERE status IN ('done', 'picked_up')) AS BIGINT) AS done
FROM d WHERE day IS NOT NULL GROUP BY day
